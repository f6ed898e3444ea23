-- The views that the statement of every job starts from.
WITH finite_records AS (
    SELECT * REPLACE (
        if(isfinite(area), area, NULL) AS area,
        if(isfinite(annual_rainfall), annual_rainfall, NULL) AS annual_rainfall,
        if(isfinite(fertilizer), fertilizer, NULL) AS fertilizer,
        if(isfinite(pesticide), pesticide, NULL) AS pesticide,
        if(isfinite(crop_yield), crop_yield, NULL) AS crop_yield
    )
    FROM crop_records
),
stripped_records AS (
    SELECT * REPLACE (
        nullif(regexp_replace(crop, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS crop,
        nullif(regexp_replace(season, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS season,
        nullif(regexp_replace(state, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS state
    )
    FROM finite_records
),
tidy AS (
    SELECT *,
        9 - list_count([crop, season, state])
          - list_count([crop_year, area, annual_rainfall, fertilizer, pesticide, crop_yield]) AS gaps,
        fertilizer / nullif(area, 0) AS fertilizer_per_ha,
        pesticide / nullif(area, 0) AS pesticide_per_ha,
        md5('42:' || record_id) AS draw
    FROM stripped_records
),
clean AS (
    SELECT * FROM tidy WHERE gaps = 0
),
clean_split AS (
    SELECT *,
        if(row_number() OVER (ORDER BY draw) <= ceil(count(*) OVER () / 5), 'test', 'train')
            AS split_name,
        (crop_yield >= median(crop_yield) OVER ())::INT AS label
    FROM clean
),
clean_measures AS (
    UNPIVOT clean ON area, annual_rainfall, fertilizer, pesticide, crop_yield
    INTO NAME feature VALUE x
),
guessed_labels AS (
    SELECT label, coalesce(share, 0.5) AS probability
    FROM clean_split
    LEFT JOIN (
        SELECT crop, avg(label) AS share FROM clean_split WHERE split_name = 'train' GROUP BY crop
    ) USING (crop)
    WHERE split_name = 'test'
),
passing AS (
    SELECT f.filter_id, f.search_text, r.*
    FROM dashboard_filters f
    JOIN tidy r
        ON (coalesce(f.crop, 'All') = 'All' OR r.crop = f.crop)
        AND (coalesce(f.state, 'All') = 'All' OR r.state = f.state)
        AND (coalesce(f.season, 'All') = 'All' OR r.season = f.season)
        AND (f.min_area IS NULL OR r.area >= f.min_area)
        AND (f.max_area IS NULL OR r.area <= f.max_area)
        AND (f.min_rainfall IS NULL OR r.annual_rainfall >= f.min_rainfall)
        AND (f.max_rainfall IS NULL OR r.annual_rainfall <= f.max_rainfall)
)
