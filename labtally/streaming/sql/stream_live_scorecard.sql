-- uses: scorecard_board
SELECT * EXCLUDE (start_date, end_date) FROM scorecard_board WHERE range_name IN ('day', 'week') AND metric <> 'revenue'
