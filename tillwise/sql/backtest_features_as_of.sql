-- uses: feature_engineering
-- landed by: 2023-07-01 00:00:00
-- The feature view from feeds landed by the cutoff, months before it.
SELECT * FROM feature_engineering WHERE month < DATE '2023-07-01'
