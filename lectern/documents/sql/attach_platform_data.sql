SELECT * FROM platform_rows
