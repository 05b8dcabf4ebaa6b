WITH known AS ({{hourly_temperatures}}), lacking AS (
    SELECT region, date_trunc('hour', utc_ts) AS hour_ts FROM demand_real EXCEPT SELECT region, hour_ts FROM known
), placed AS (
    SELECT region AS number, region::VARCHAR AS region, radians(latitude) AS north, radians(longitude) AS east
    FROM region_lookup
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), candidates AS (
    SELECT a.region, b.region AS donor_region,
        2 * 6371 * asin(least(1, sqrt(
            sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2
        ))) AS distance_km,
        row_number() OVER (PARTITION BY a.region ORDER BY round(distance_km, 7), b.number) AS place
    FROM placed a JOIN placed b ON a.region <> b.region
    WHERE a.region IN (SELECT region FROM lacking) AND b.region IN (SELECT region FROM known)
), offers AS (
    SELECT c.region, k.hour_ts, donor_region, distance_km, k.temperature
    FROM candidates c JOIN known k ON k.region = c.donor_region
    WHERE place <= 3
    QUALIFY place = min(place) OVER (PARTITION BY c.region, k.hour_ts)
)
SELECT * FROM lacking LEFT JOIN offers USING (region, hour_ts)
