-- The registry after every sound edit.
-- uses: gate_validation
WITH latest AS (
    SELECT * FROM gate_revisions
    WHERE revision_id IN (SELECT revision_id FROM gate_validation WHERE verdict = 'ok')
    QUALIFY row_number() OVER (PARTITION BY gate ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT gate, start_lat, start_lon, end_lat, end_lon, laden_direction, revision_id FROM latest WHERE NOT retired
UNION ALL
SELECT *, NULL FROM gates ANTI JOIN latest USING (gate)
