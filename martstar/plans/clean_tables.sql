-- Raw text tables with NA tokens as NULL, and the seven clean tables, in
-- DuckDB SQL over views named after the raw exports. Query statements extend
-- this WITH list; each clean table states the cleaner's rules independently of
-- the Spark code so the two can be compared row for row.
na_orders AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_orders
),
na_order_items AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_order_items
),
na_order_payments AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_order_payments
),
na_order_reviews AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_order_reviews
),
na_customers AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_customers
),
na_products AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_products
),
na_sellers AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_sellers
),
na_translation AS (
  SELECT CASE WHEN COLUMNS(* EXCLUDE (_ord)) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE COLUMNS(* EXCLUDE (_ord)) END, _ord FROM raw_category_translation
),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         lower(regexp_replace(customer_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS customer_city,
         upper(regexp_replace(customer_state, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS customer_state
  FROM na_customers
  WHERE customer_id IS NOT NULL AND customer_id <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ord) = 1
),
clean_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         lower(regexp_replace(seller_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS seller_city,
         upper(regexp_replace(seller_state, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS seller_state
  FROM na_sellers
  WHERE seller_id IS NOT NULL AND seller_id <> ''
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY _ord) = 1
),
num_products AS (
  SELECT product_id, product_category_name, _ord,
         regexp_extract(product_weight_g, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS w,
         regexp_extract(product_length_cm, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS l,
         regexp_extract(product_height_cm, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS h,
         regexp_extract(product_width_cm, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS wd,
         regexp_extract(product_photos_qty, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS ph
  FROM na_products
  WHERE product_id IS NOT NULL AND product_id <> ''
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ord) = 1
),
products_untranslated AS (
  SELECT product_id, product_category_name,
         round_even(TRY_CAST(NULLIF(w, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS product_weight_g,
         round_even(TRY_CAST(NULLIF(l, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS product_length_cm,
         round_even(TRY_CAST(NULLIF(h, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS product_height_cm,
         round_even(TRY_CAST(NULLIF(wd, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS product_width_cm,
         COALESCE(
           CASE WHEN regexp_full_match(ph, '[+-]?[0-9]+') THEN TRY_CAST(ph AS BIGINT) END,
           CASE WHEN floor(TRY_CAST(NULLIF(ph, '') AS DOUBLE)) = TRY_CAST(NULLIF(ph, '') AS DOUBLE)
                 AND abs(TRY_CAST(NULLIF(ph, '') AS DOUBLE)) < 9.2e18
                THEN CAST(TRY_CAST(NULLIF(ph, '') AS DOUBLE) AS BIGINT) END
         ) AS product_photos_qty
  FROM num_products
),
clean_products AS (
  SELECT p.product_id, p.product_category_name, t.product_category_name_english,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         p.product_photos_qty
  FROM products_untranslated p
  LEFT JOIN na_translation t ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
),
clean_orders AS (
  SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
         CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS order_approved_at,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM na_orders
  WHERE order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL AND customer_id <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ord) = 1
),
num_items AS (
  SELECT order_id, product_id, seller_id, shipping_limit_date, _ord,
         regexp_extract(order_item_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS k,
         regexp_extract(price, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS p,
         regexp_extract(freight_value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS f
  FROM na_order_items
  WHERE order_id IS NOT NULL AND order_id <> '' AND order_item_id IS NOT NULL AND order_item_id <> ''
    AND price IS NOT NULL AND price <> '' AND freight_value IS NOT NULL AND freight_value <> ''
),
parsed_items AS (
  SELECT order_id,
         COALESCE(
           CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END,
           CASE WHEN floor(TRY_CAST(NULLIF(k, '') AS DOUBLE)) = TRY_CAST(NULLIF(k, '') AS DOUBLE)
                 AND abs(TRY_CAST(NULLIF(k, '') AS DOUBLE)) < 9.2e18
                THEN CAST(TRY_CAST(NULLIF(k, '') AS DOUBLE) AS BIGINT) END
         ) AS order_item_id,
         product_id, seller_id,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
         round_even(TRY_CAST(NULLIF(p, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS price,
         round_even(TRY_CAST(NULLIF(f, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS freight_value,
         _ord
  FROM num_items
),
clean_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
  FROM parsed_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY _ord) = 1
),
num_payments AS (
  SELECT order_id, payment_type, _ord,
         regexp_extract(payment_sequential, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS s,
         regexp_extract(payment_installments, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS i,
         regexp_extract(payment_value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS v
  FROM na_order_payments
  WHERE order_id IS NOT NULL AND order_id <> '' AND payment_value IS NOT NULL AND payment_value <> ''
),
parsed_payments AS (
  SELECT order_id,
         COALESCE(
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END,
           CASE WHEN floor(TRY_CAST(NULLIF(s, '') AS DOUBLE)) = TRY_CAST(NULLIF(s, '') AS DOUBLE)
                 AND abs(TRY_CAST(NULLIF(s, '') AS DOUBLE)) < 9.2e18
                THEN CAST(TRY_CAST(NULLIF(s, '') AS DOUBLE) AS BIGINT) END
         ) AS payment_sequential,
         payment_type,
         COALESCE(
           CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS BIGINT) END,
           CASE WHEN floor(TRY_CAST(NULLIF(i, '') AS DOUBLE)) = TRY_CAST(NULLIF(i, '') AS DOUBLE)
                 AND abs(TRY_CAST(NULLIF(i, '') AS DOUBLE)) < 9.2e18
                THEN CAST(TRY_CAST(NULLIF(i, '') AS DOUBLE) AS BIGINT) END,
           1
         ) AS payment_installments,
         round_even(TRY_CAST(NULLIF(v, '') AS DOUBLE) * 100, 0) / 100 + 0.0 AS payment_value,
         _ord
  FROM num_payments
),
clean_order_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM parsed_payments
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY _ord) = 1
),
num_reviews AS (
  SELECT review_id, order_id, review_creation_date, review_answer_timestamp,
         regexp_extract(review_score, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) AS sc
  FROM na_order_reviews
  WHERE review_id IS NOT NULL AND review_id <> '' AND order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ord) = 1
),
clean_order_reviews AS (
  SELECT review_id, order_id,
         COALESCE(
           CASE WHEN regexp_full_match(sc, '[+-]?[0-9]+') THEN TRY_CAST(sc AS BIGINT) END,
           CASE WHEN floor(TRY_CAST(NULLIF(sc, '') AS DOUBLE)) = TRY_CAST(NULLIF(sc, '') AS DOUBLE)
                 AND abs(TRY_CAST(NULLIF(sc, '') AS DOUBLE)) < 9.2e18
                THEN CAST(TRY_CAST(NULLIF(sc, '') AS DOUBLE) AS BIGINT) END
         ) AS review_score,
         CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS review_creation_date,
         CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?') THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
  FROM num_reviews
),
dim_customer AS (
  SELECT customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
  FROM clean_customers
),
dim_seller AS (
  SELECT seller_id, seller_city, seller_state, seller_zip_code_prefix FROM clean_sellers
),
dim_product AS (
  SELECT product_id, product_category_name, product_category_name_english, product_weight_g,
         round_even(product_length_cm * product_height_cm * product_width_cm * 100, 0) / 100 + 0.0 AS product_volume_cm3
  FROM clean_products
),
dim_date AS (
  SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         CAST(week(d) AS INTEGER) AS week, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
         dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
  FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM clean_orders
        WHERE order_purchase_timestamp IS NOT NULL)
),
dim_order AS (
  SELECT o.order_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
         CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS delivery_delay_days,
         r.review_score
  FROM clean_orders o LEFT JOIN clean_order_reviews r ON o.order_id = r.order_id
),
item_totals AS (
  SELECT order_id,
         CAST(COALESCE(sum(TRY_CAST(price AS DECIMAL(18,2))), 0) AS DOUBLE) AS sum_prices,
         count(order_item_id) AS order_item_count
  FROM clean_order_items GROUP BY order_id
),
payment_summary AS (
  SELECT order_id,
         CAST(COALESCE(sum(TRY_CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_payment,
         arg_min({'payment_type': payment_type, 'payment_installments': payment_installments},
                 {'vn': payment_value IS NULL, 'v': -payment_value, 'sn': payment_sequential IS NULL, 's': payment_sequential}) AS dom
  FROM clean_order_payments GROUP BY order_id
),
fact_sales AS (
  SELECT i.order_id, i.order_item_id, CAST(o.order_purchase_timestamp AS DATE) AS date_id,
         o.customer_id, i.product_id, i.seller_id, i.price AS item_price, i.freight_value,
         round_even(pm.total_payment * (i.price / t.sum_prices) * 100, 0) / 100 + 0.0 AS payment_value_allocated,
         COALESCE(o.order_status = 'delivered', false) AS is_delivered,
         COALESCE(o.order_status IN ('canceled', 'unavailable'), false) AS is_canceled,
         o.order_delivered_customer_date <= o.order_estimated_delivery_date AS is_on_time,
         t.order_item_count,
         pm.dom.payment_type AS payment_type,
         pm.dom.payment_installments AS payment_installments
  FROM clean_order_items i
  JOIN clean_orders o ON i.order_id = o.order_id
  JOIN item_totals t ON i.order_id = t.order_id
  JOIN payment_summary pm ON i.order_id = pm.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND t.sum_prices > 0
    AND EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = i.product_id)
    AND EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id)
),
payment_totals AS (
  SELECT order_id, CAST(COALESCE(sum(TRY_CAST(payment_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS payment_value
  FROM clean_order_payments GROUP BY order_id
),
wide_sales AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, p.product_category_name, p.product_weight_g,
         p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_photos_qty,
         p.product_category_name_english, pt.payment_value,
         COALESCE(o.order_status = 'delivered', false) AS is_delivered,
         COALESCE(o.order_status IN ('canceled', 'unavailable'), false) AS is_canceled,
         COALESCE(o.order_delivered_customer_date <= o.order_estimated_delivery_date, false) AS is_on_time
  FROM clean_order_items i
  JOIN clean_orders o ON i.order_id = o.order_id
  LEFT JOIN clean_products p ON i.product_id = p.product_id
  LEFT JOIN payment_totals pt ON i.order_id = pt.order_id
)
