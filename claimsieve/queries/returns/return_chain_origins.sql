-- The origin of each document that names an original, found one step at a time.
WITH RECURSIVE parents AS (
    SELECT document_id, min(original_invoice_id) AS parent FROM document_lines WHERE original_invoice_id <> ''
    GROUP BY 1
), walks AS (
    SELECT document_id, parent AS reached, [document_id] AS passed FROM parents
    UNION ALL
    SELECT w.document_id, p.parent, list_append(passed, reached)
    FROM walks w JOIN parents p ON p.document_id = w.reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT *, list_contains(passed, reached) AS looped FROM walks
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY len(passed) DESC) = 1
)
SELECT document_id, if(looped, NULL, reached) AS origin_id, if(looped, NULL, len(passed))::INT AS hops,
       CASE WHEN looped THEN 'loop' WHEN reached IN (SELECT document_id FROM document_lines) THEN 'found'
            ELSE 'unknown' END AS status
FROM ends
