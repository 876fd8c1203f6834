-- uses: csv_inventory raw_table_summary
SELECT (SELECT count(*) FROM csv_inventory) AS csv_files, * FROM raw_table_summary
