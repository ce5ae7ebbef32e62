-- uses: keyed_rows
SELECT * EXCLUDE (source_file, bikeid, copy_no) FROM keyed_rows WHERE copy_no = 1
