-- The reports of listed gates that arrived within two hours.
-- uses: reports
SELECT * FROM reports SEMI JOIN gates USING (gate) WHERE arrival - t <= 7200
