SELECT * FROM bronze_klines
