SELECT * FROM union_eras WHERE contains(source_file, '202401')
