-- Every period row's score, once.
-- uses: period_scores
SELECT * FROM period_scores
