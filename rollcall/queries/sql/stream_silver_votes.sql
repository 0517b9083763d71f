-- uses: silver_votes
SELECT * FROM silver_votes
