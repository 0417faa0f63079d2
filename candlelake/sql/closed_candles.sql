SELECT * FROM bronze_klines WHERE is_closed
