-- scan_absent_products: the expected result, in DuckDB SQL over views named as the tables.
SELECT * FROM catalog WHERE status = 'ABSENT'
