-- Definitions shared by the SQL statements of all queries.
WITH business_fields AS (
    SELECT *, string_split(line, '::') AS fields,
           coalesce(array_to_string(fields[3:], ''), '') <> '' AS complete
    FROM business_lines
), parsed_businesses AS (
    SELECT fields[1] AS business_id, fields[2] AS full_address, fields[3] AS categories
    FROM business_fields WHERE complete
), review_fields AS (
    SELECT *, string_split(line, '::') AS fields,
           coalesce(array_to_string(fields[4:], ''), '') <> '' AS complete,
           try_cast(regexp_extract(
               fields[4], '^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$', 1
           ) AS DOUBLE) AS stars
    FROM review_lines
), parsed_reviews AS (
    SELECT file_id, fields[1] AS review_id, fields[2] AS user_id, fields[3] AS business_id, stars,
           fields[4] AS stars_raw
    FROM review_fields WHERE isfinite(stars)
), counted_reviews AS (
    SELECT * FROM reviews WHERE business_id IS NOT NULL AND isfinite(stars)
), attributed_reviews AS (
    SELECT * FROM counted_reviews WHERE user_id <> '' AND business_id <> ''
), links AS (
    SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id <> '' AND business_id <> ''
), means AS (
    SELECT business_id, avg(stars) AS avg_rating, count(*) AS n_reviews FROM counted_reviews GROUP BY business_id
), listings AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY business_id ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST
    ) = 1
), top_details AS (
    SELECT business_id, coalesce(full_address, '') AS full_address, coalesce(categories, '') AS categories, avg_rating
    FROM (SELECT * FROM means ORDER BY avg_rating DESC, business_id LIMIT 10) LEFT JOIN listings USING (business_id)
), valid_changes AS (
    SELECT DISTINCT * FROM business_changes WHERE business_id IS NOT NULL AND change_type IN ('upsert', 'delete')
), list_items AS (
    SELECT categories, regexp_replace(item, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS category
    FROM (
        SELECT categories, regexp_replace(categories, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
               unnest(string_split(trimmed[6:-2], ',')) AS item
        FROM (SELECT categories FROM businesses
              UNION SELECT categories FROM business_changes
              UNION SELECT categories FROM parsed_businesses)
    )
    WHERE category <> ''
), business_categories AS (
    SELECT DISTINCT business_id, category FROM businesses JOIN list_items USING (categories)
    WHERE business_id IS NOT NULL
), business_places AS (
    SELECT DISTINCT business_id, place FROM businesses JOIN places ON contains(full_address, place)
    WHERE business_id IS NOT NULL
), stanford_ids AS (
    SELECT DISTINCT business_id FROM businesses WHERE business_id IS NOT NULL AND contains(full_address, 'Stanford')
), current_reviews AS (
    SELECT * EXCLUDE (received_at), min(reviewed_at) OVER (PARTITION BY review_id) AS first_reviewed_at
    FROM review_feed
    WHERE review_id <> '' AND business_id IS NOT NULL AND isfinite(stars) AND reviewed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY reviewed_at DESC, delivery_id DESC) = 1
), on_time_reviews AS (
    SELECT DISTINCT review_id, user_id, business_id, stars, reviewed_at FROM review_feed
    WHERE epoch_us(received_at) - epoch_us(reviewed_at) BETWEEN 0 AND 72 * 3600000000
), category_report AS (
    SELECT DISTINCT category AS line FROM parsed_businesses JOIN list_items USING (categories)
    WHERE contains(full_address, 'Palo Alto')
), parsed_means AS (
    SELECT business_id, avg(stars) AS avg_rating FROM parsed_reviews GROUP BY business_id
), printed_means AS (
    -- The fewest decimals that identify the 32-bit float. A plain cast to text sometimes gives one more.
    SELECT avg_rating, arg_min(printed, decimals) AS printed
    FROM (
        SELECT *, printf('%.' || decimals || 'f', avg_rating::FLOAT::DOUBLE) AS printed
        FROM (SELECT avg_rating, unnest(range(1, 13)) AS decimals FROM (FROM parsed_means UNION BY NAME FROM means))
    )
    WHERE printed::FLOAT = avg_rating::FLOAT GROUP BY avg_rating
), top_report AS (
    SELECT *, business_id || chr(9) || printed AS line FROM parsed_means JOIN printed_means USING (avg_rating)
    ORDER BY avg_rating DESC, business_id LIMIT 10
), details_report AS (
    SELECT business_id, coalesce(b.full_address, '') AS address, coalesce(b.categories, '') AS packed, avg_rating,
           concat_ws(chr(9), business_id, address, packed, printed) AS line
    FROM top_report LEFT JOIN parsed_businesses b USING (business_id)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY b.full_address DESC, b.categories DESC) = 1
), reviewer_report AS (
    SELECT user_id, stars, user_id || chr(9) || stars_raw AS line FROM parsed_reviews
    WHERE business_id IN (SELECT business_id FROM parsed_businesses WHERE contains(full_address, 'Stanford'))
)
