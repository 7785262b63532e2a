-- The batch export holds what a capture of the same messages lands.
-- uses: live_capture
SELECT * FROM live_capture
