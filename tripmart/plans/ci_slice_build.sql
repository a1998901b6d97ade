SELECT * FROM silver_trips WHERE contains(source_file, '202401')
