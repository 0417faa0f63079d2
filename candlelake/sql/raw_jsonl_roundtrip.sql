SELECT symbol, date, hour, value FROM raw_kline_lines
