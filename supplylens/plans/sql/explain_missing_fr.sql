-- explain_missing_fr: the expected result, in DuckDB SQL over views named as the tables.
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM error_log),
t AS (SELECT log_file, line_no, trace_id, trace_type, CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?') THEN TRY_CAST(replace(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)?'), ',', '.') AS TIMESTAMP) END AS DATE) AS Date, regexp_replace(replace(error_message, 'Duplicate with', 'Perfect Duplicate with'), 'Duplicate value of field .*?(TR_)', 'Logical Duplicate with \1', 'g') AS et FROM lines),
m AS (SELECT log_file, line_no, trace_id, trace_type, Date,
             regexp_extract_all(et, '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 1) AS e, regexp_extract_all(et, '(?:^|[^\p{L}\p{N}_])([\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?->[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)?) \(([^)]+)\)', 2) AS d
      FROM t WHERE starts_with(et, 'Missing relationship')),
x AS (SELECT log_file, line_no, trace_id, trace_type, Date, unnest(e) AS edge, unnest(d) AS detail,
             CAST(unnest(range(len(e))) AS INTEGER) AS pos FROM m),
tr AS (SELECT *, edge || ' (' || detail || ')' AS txt, '(' || detail || ')' AS d0,
       CASE WHEN trace_type = 'BRASSERIE-COND' THEN replace(d0, 'NumeroLotProductionSource', 'NumeroLotProduction') ELSE d0 END AS d1,
       CASE WHEN trace_type = 'BRASSERIE-OF' AND contains(txt, 'trace->BRASSERIE-REC') THEN replace(d1, 'C.NumeroLotSource', 'NumeroLotReception ') ELSE d1 END AS d2,
       CASE WHEN trace_type = 'BRASSERIE-OF' AND contains(txt, 'trace->BRASSERIE-OF') THEN replace(d2, 'C.NumeroLotSource', 'NumeroLotProduction') ELSE d2 END AS d3,
       CASE WHEN trace_type = 'BRASSERIE-OF' AND contains(txt, 'BRASSERIE-COND->trace') THEN replace(d3, 'NumeroLotProduction', 'NumeroLotProductionSource ') ELSE d3 END AS d4,
       CASE WHEN trace_type = 'BRASSERIE-OF' AND contains(txt, 'BRASSERIE-OF->trace') THEN replace(d4, 'NumeroLotProduction', 'C.NumeroLotSource') ELSE d4 END AS d5,
       CASE WHEN trace_type = 'BRASSERIE-REC' AND contains(txt, 'trace->MALTERIE-EXP') THEN replace(d5, 'BonLivraison', 'NumeroBL') ELSE d5 END AS d6,
       CASE WHEN trace_type = 'BRASSERIE-REC' AND contains(txt, 'BRASSERIE-OF->trace') THEN replace(d6, 'NumeroLotReception', 'C.NumeroLotSource') ELSE d6 END AS d7,
       CASE WHEN trace_type = 'MALTERIE-EXP' AND contains(txt, 'trace->MALTERIE-OF') THEN replace(replace(d7, 'C.PredecesseurCelluleOrigine', 'CelluleDestination'), 'C.Predecesseur', '') ELSE d7 END AS d8,
       CASE WHEN trace_type = 'MALTERIE-EXP' AND contains(txt, 'BRASSERIE-REC->trace') THEN replace(d8, 'NumeroBL', 'BonLivraison') ELSE d8 END AS d9,
       CASE WHEN trace_type = 'MALTERIE-OF' AND contains(txt, 'trace->') THEN replace(replace(d9, 'C.PredecesseurCelluleOrigine', 'CelluleDestination'), 'C.Predecesseur', '') ELSE d9 END AS d10,
       CASE WHEN trace_type = 'MALTERIE-OF' AND contains(txt, '->trace') THEN replace(replace(replace(d10, 'TypeFlux', 'C.PredecesseurTypeFlux'), 'NumeroFlux', 'C.PredecesseurNumeroFlux'), 'CelluleDestination', 'C.PredecesseurCelluleOrigine') ELSE d10 END AS d11,
       CASE WHEN trace_type = 'MALTERIE-REC' AND contains(txt, 'MALTERIE-OF->trace') THEN replace(replace(replace(d11, 'TypeFlux', 'C.PredecesseurTypeFlux'), 'NumeroFlux', 'C.PredecesseurNumeroFlux'), 'CelluleDestination', 'C.PredecesseurCelluleOrigine') ELSE d11 END AS d12
     FROM x),
sent AS (SELECT log_file, line_no, edge, pos,
                CASE WHEN edge IN ('BRASSERIE-OF->trace', 'MALTERIE-OF->trace', 'MALTERIE-EXP->trace') THEN 'Absence ' || regexp_extract(edge, '(?:^|[^\p{L}\p{N}_])([A-Z]+(?:-[A-Z]+)*)(?:$|[^\p{L}\p{N}_])', 1) || ' aval dont un ' || d12
                     WHEN contains(edge, 'trace->') THEN 'Absence ' || regexp_extract(edge, '(?:^|[^\p{L}\p{N}_])([A-Z]+(?:-[A-Z]+)*)(?:$|[^\p{L}\p{N}_])', 1) || ' amont dont ' || d12
                     ELSE 'Absence ' || regexp_extract(edge, '(?:^|[^\p{L}\p{N}_])([A-Z]+(?:-[A-Z]+)*)(?:$|[^\p{L}\p{N}_])', 1) || ' aval dont ' || d12 END AS s FROM tr)
SELECT log_file, line_no, edge, string_agg(s, ',' || chr(10) ORDER BY pos) AS explanation FROM sent GROUP BY log_file, line_no, edge
