-- files_modified_on: the expected result, in DuckDB SQL over views named as the tables.
SELECT file_name, modified FROM landed_files WHERE CAST(modified AS DATE) = DATE '2024-06-14'
