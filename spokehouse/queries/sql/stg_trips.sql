-- uses: typed_rows
SELECT * EXCLUDE (source_file, bikeid, copy_no) FROM typed_rows WHERE copy_no = 1
