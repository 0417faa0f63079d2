"""The command-line jobs run end to end on a landed JSONL folder."""

import pytest

from candlelake.cli import main
from candlelake.plans.maintenance import read_gold
from candlelake.sources.lake import read_bronze, write_landed_lines
from candlelake.sources.tables import read_table


def test_cli_jobs(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/sf0.001", "raw_kline_lines")
    write_landed_lines(raw, str(tmp_path / "raw"))
    first = raw.selectExpr("min(concat(date, ' ', hour)) AS h").first().h
    date, hour = first.split(" ")
    main(["raw-to-bronze", "--raw-root", str(tmp_path / "raw"), "--bronze-root", str(tmp_path / "bronze"),
          "--start-date", date, "--start-hour", str(int(hour)), "--end-date", date, "--end-hour", str(int(hour) + 2)])
    bronze = read_bronze(spark, str(tmp_path / "bronze"))
    assert bronze.count() > 0
    assert {r.hour for r in bronze.select("hour").distinct().collect()} <= {f"{int(hour):02d}", f"{int(hour) + 1:02d}"}
    main(["silver", "--bronze-root", str(tmp_path / "bronze"), "--silver-root", str(tmp_path / "silver")])
    main(["gold", "--silver-root", str(tmp_path / "silver"), "--gold-root", str(tmp_path / "gold")])
    assert read_gold(spark, str(tmp_path / "gold")).count() > 0
    with pytest.raises(ValueError):
        main(["raw-to-bronze", "--raw-root", "x", "--bronze-root", "y", "--start-date", date, "--start-hour", "5",
              "--end-date", date, "--end-hour", "5"])


def test_cli_feed_landing(spark, data_root, tmp_path):
    from candlelake.sources.lake import read_landed_lines

    inbox = tmp_path / "inbox"
    read_table(spark, f"{data_root}/sf0.001", "feed_messages").write.parquet(str(inbox))
    args = ["land-feed", "--messages-dir", str(inbox), "--landing-root", str(tmp_path / "landing"),
            "--rejects-root", str(tmp_path / "rejects"), "--checkpoint", str(tmp_path / "ckpt"), "--once"]
    main(args)
    landed = read_landed_lines(spark, str(tmp_path / "landing")).count()
    main(args)
    assert landed > 0 and read_landed_lines(spark, str(tmp_path / "landing")).count() == landed
