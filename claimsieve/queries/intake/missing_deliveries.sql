-- The kinds of sheet that each month folder lacks.
-- uses: discover_sheet_files
SELECT period, unnest(['settlement', 'secondary', 'primary']) AS kind FROM discover_sheet_files WHERE period IS NOT NULL
EXCEPT
SELECT period, kind FROM discover_sheet_files
