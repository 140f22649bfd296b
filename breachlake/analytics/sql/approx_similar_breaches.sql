-- uses: shared_victims
SELECT * FROM shared_victims WHERE codigo_a < codigo_b AND similitud >= 0.5
