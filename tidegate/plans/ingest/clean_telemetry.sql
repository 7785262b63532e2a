-- The clean reports as they are handed out.
-- uses: clean_reports
SELECT gate, mmsi, observed_at, latitude, longitude, sog, cog, vessel_class, capacity_dwt, copies FROM clean_reports
