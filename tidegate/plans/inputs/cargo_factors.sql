-- The commodity and net calorific value of every class that occurs.
SELECT vessel_class, coalesce(commodity, 'unknown') AS commodity, coalesce(ncv, 0) AS ncv
FROM (SELECT vessel_class FROM telemetry UNION SELECT vessel_class FROM vessel_register)
LEFT JOIN (VALUES ('crude_tanker', 'crude_oil', 42.3),
                  ('product_tanker', 'refined_products', 44.3),
                  ('lng_carrier', 'lng', 48.0)) known(vessel_class, commodity, ncv) USING (vessel_class)
