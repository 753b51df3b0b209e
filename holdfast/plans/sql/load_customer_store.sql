-- uses: export_verdicts
WITH loaded_cells AS (SELECT cells FROM export_verdicts WHERE reason IS NULL)
SELECT * FROM (
    -- includes: typed_cells
)
