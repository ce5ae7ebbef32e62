-- uses: current_rows
SELECT ride_id, source_file, started_at, ended_at,
    count(*) OVER ride AS copies,
    count(DISTINCT source_file) OVER ride AS files
FROM current_rows
WINDOW ride AS (PARTITION BY ride_id)
QUALIFY copy_no = 1
