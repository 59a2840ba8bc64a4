"""Reference SQL for the report jobs of ``analytics``, in DuckDB's dialect.

Each constant states what one report returns, written plainly over the raw
tables registered as views ``raw_orders``, ``raw_order_items``,
``raw_customers``, ``raw_products`` and ``raw_payments``. The tests run them in
DuckDB over the same Parquet files and compare with the Spark jobs. DuckDB
sums doubles in its own order, so amounts agree to rounding, not bit for bit.
"""

from __future__ import annotations

# Staging views, the star schema and the calendar, shared by every query.
STAR_CTES = """
WITH stg_orders AS (
  SELECT order_id, customer_id, order_status,
         order_purchase_timestamp AS purchase_ts,
         order_approved_at AS approved_ts,
         order_delivered_customer_date AS delivered_ts,
         order_estimated_delivery_date AS estimated_delivery_ts,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days
  FROM raw_orders WHERE order_id IS NOT NULL
), stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, price, freight_value
  FROM raw_order_items WHERE order_id IS NOT NULL
), stg_customers AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state
  FROM raw_customers WHERE customer_id IS NOT NULL
), stg_products AS (
  SELECT DISTINCT product_id, COALESCE(product_category_name, 'unknown') AS product_category_name
  FROM raw_products WHERE product_id IS NOT NULL
), stg_payments AS (
  SELECT order_id, payment_type, payment_installments, payment_value
  FROM raw_payments WHERE order_id IS NOT NULL
), fact_orders AS (
  SELECT oi.order_id, o.customer_id, oi.product_id, oi.seller_id,
         CAST(o.purchase_ts AS DATE) AS order_date, oi.price, oi.freight_value,
         o.delivery_days, o.order_status
  FROM stg_orders o JOIN stg_order_items oi ON o.order_id = oi.order_id
), dim_customer AS (
  SELECT customer_id, customer_unique_id, customer_city, customer_state FROM stg_customers
), dim_product AS (
  SELECT product_id, product_category_name FROM stg_products
), dim_date AS (
  SELECT d AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, strftime(d, '%a') AS day_name,
         strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT CAST(DATE '2016-01-01' + to_days(CAST(i AS INTEGER)) AS DATE) AS d FROM range(2000) t(i))
)
"""


def _q(body: str) -> str:
    return STAR_CTES + body


STG_ORDERS_SQL = _q("SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = _q("SELECT * FROM stg_order_items")
STG_CUSTOMERS_SQL = _q("SELECT * FROM stg_customers")
STG_PRODUCTS_SQL = _q("SELECT * FROM stg_products")
STG_PAYMENTS_SQL = _q("SELECT * FROM stg_payments")

FACT_ORDERS_SQL = _q("SELECT * FROM fact_orders")
DIM_CUSTOMER_SQL = _q("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
FACT_ORDERS_COUNT_SQL = _q("SELECT count(*) AS fact_orders_count FROM fact_orders")

RAW_ROW_COUNTS_SQL = """
SELECT 'orders' AS tbl, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'customers', count(*) FROM raw_customers
UNION ALL SELECT 'products', count(*) FROM raw_products
UNION ALL SELECT 'payments', count(*) FROM raw_payments
UNION ALL SELECT 'sellers', count(*) FROM raw_sellers
"""

STAGING_DROP_REPORT_SQL = _q("""
SELECT 'stg_orders' AS model, (SELECT count(*) FROM raw_orders) AS raw_rows,
       (SELECT count(*) FROM raw_orders WHERE order_id IS NULL) AS null_key_rows,
       0 AS merged_rows, (SELECT count(*) FROM stg_orders) AS staged_rows
UNION ALL SELECT 'stg_order_items', (SELECT count(*) FROM raw_order_items),
       (SELECT count(*) FROM raw_order_items WHERE order_id IS NULL), 0,
       (SELECT count(*) FROM stg_order_items)
UNION ALL SELECT 'stg_customers', (SELECT count(*) FROM raw_customers),
       (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL),
       (SELECT count(*) FROM raw_customers WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM stg_customers),
       (SELECT count(*) FROM stg_customers)
UNION ALL SELECT 'stg_products', (SELECT count(*) FROM raw_products),
       (SELECT count(*) FROM raw_products WHERE product_id IS NULL),
       (SELECT count(*) FROM raw_products WHERE product_id IS NOT NULL) - (SELECT count(*) FROM stg_products),
       (SELECT count(*) FROM stg_products)
UNION ALL SELECT 'stg_payments', (SELECT count(*) FROM raw_payments),
       (SELECT count(*) FROM raw_payments WHERE order_id IS NULL), 0,
       (SELECT count(*) FROM stg_payments)
""")

STAR_JOIN_SQL = _q("""
SELECT f.*, c.customer_unique_id, c.customer_city, c.customer_state, p.product_category_name,
       d.year, d.month, d.day, d.day_name, d.month_name, d.quarter
FROM fact_orders f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_date d ON f.order_date = d.date_day
""")

ORPHAN_CUSTOMER_ROWS_SQL = _q("""
SELECT f.* FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
""")

ORPHAN_PRODUCT_ROWS_SQL = _q("""
SELECT f.* FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
""")

DQ_ROW_COUNT_SQL = _q("""
SELECT 'row_count' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM fact_orders
""")

DQ_ORPHANED_CUSTOMERS_SQL = _q("""
SELECT 'orphaned_customers' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
""")

DQ_ORPHANED_PRODUCTS_SQL = _q("""
SELECT 'orphaned_products' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
""")

QUALITY_GATES_SQL = _q("""
SELECT 'row_count' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM fact_orders
UNION ALL
SELECT 'orphaned_customers', count(*), count(*) = 0 FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT 'orphaned_products', count(*), count(*) = 0 FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
""")

DQ_CALENDAR_COVERAGE_SQL = _q("""
SELECT 'calendar_coverage' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_day = f.order_date)
""")

DQ_DUPLICATE_DIMENSION_KEYS_SQL = _q("""
SELECT 'duplicate_customer_keys' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_product_keys', count(*), count(*) = 0
FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1)
""")

STAR_VERIFICATION_SQL = _q("""
SELECT (SELECT count(*) FROM fact_orders) AS fact_orders_count,
       (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
          (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)) AS orphaned_customers,
       (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
          (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)) AS orphaned_products
""")

CUSTOMER_SPEND_SQL = _q("""
SELECT customer_id, sum(price) AS total_spend
FROM fact_orders
WHERE order_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'
GROUP BY customer_id
""")

CUSTOMER_SPEND_BY_PERSON_SQL = _q("""
SELECT c.customer_unique_id, sum(f.price) AS total_spend, count(DISTINCT f.order_id) AS order_count
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.order_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'
GROUP BY c.customer_unique_id
""")

MONTHLY_REVENUE_SQL = _q("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(price) AS revenue
FROM fact_orders GROUP BY 1, 2
""")

REVENUE_BY_STATE_SQL = _q("""
SELECT c.customer_state, sum(f.price) AS revenue
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_state
""")

KPIS_SQL = _q("""
SELECT sum(price) AS total_revenue, count(DISTINCT order_id) AS order_count,
       avg(delivery_days) AS avg_delivery_days
FROM fact_orders
""")

AVG_DELIVERY_DAYS_PER_ORDER_SQL = _q("""
SELECT avg(delivery_days) AS avg_delivery_days
FROM (SELECT DISTINCT order_id, delivery_days FROM fact_orders WHERE delivery_days IS NOT NULL)
""")

TOP_CATEGORIES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST,
                                product_category_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_category_name, revenue
FROM (SELECT p.product_category_name, sum(f.price) AS revenue
      FROM fact_orders f LEFT JOIN dim_product p ON f.product_id = p.product_id
      GROUP BY p.product_category_name)
QUALIFY rank <= 10
""")

MONTHLY_KPIS_SQL = _q("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(price) AS revenue, count(DISTINCT order_id) AS order_count,
       avg(delivery_days) AS avg_delivery_days
FROM fact_orders GROUP BY 1, 2
""")

REVENUE_BY_STATE_MONTH_SQL = _q("""
SELECT c.customer_state, CAST(year(f.order_date) AS INTEGER) AS year,
       CAST(month(f.order_date) AS INTEGER) AS month, sum(f.price) AS revenue
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2, 3
""")

DELIVERY_DAYS_BY_STATE_SQL = _q("""
SELECT c.customer_state, avg(f.delivery_days) AS avg_delivery_days,
       count(f.delivery_days) AS delivered_rows
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_state
""")

TOP_CATEGORIES_BY_MONTH_SQL = _q("""
SELECT year, month,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST,
                                product_category_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_category_name, revenue
FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
             p.product_category_name, sum(f.price) AS revenue
      FROM fact_orders f LEFT JOIN dim_product p ON f.product_id = p.product_id
      GROUP BY 1, 2, 3)
QUALIFY rank <= 10
""")

QUARTERLY_REVENUE_SQL = _q("""
SELECT d.year, d.quarter, sum(f.price) AS revenue, count(*) AS item_rows
FROM fact_orders f JOIN dim_date d ON f.order_date = d.date_day
GROUP BY 1, 2
""")

REVENUE_BY_WEEKDAY_SQL = _q("""
SELECT d.day_name, sum(f.price) AS revenue, count(*) AS item_rows,
       count(DISTINCT f.order_id) AS order_count
FROM fact_orders f JOIN dim_date d ON f.order_date = d.date_day
GROUP BY 1
""")

SELLER_REVENUE_SQL = _q("""
SELECT seller_id, sum(price) AS revenue, sum(freight_value) AS freight, count(*) AS item_rows,
       count(DISTINCT order_id) AS order_count
FROM fact_orders GROUP BY seller_id
""")

PAYMENT_TOTALS_BY_TYPE_SQL = _q("""
SELECT payment_type, count(*) AS payment_rows, sum(payment_value) AS total_value,
       avg(payment_installments) AS avg_installments, count(DISTINCT order_id) AS order_count
FROM stg_payments GROUP BY payment_type
""")

PAYMENT_RECONCILIATION_SQL = _q("""
SELECT COALESCE(c.order_id, p.order_id) AS order_id, c.charged, p.paid, p.paid - c.charged AS difference,
       CASE WHEN c.order_id IS NULL THEN 'no_items' WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN p.paid IS NULL OR c.charged IS NULL THEN 'unknown'
            WHEN round(p.paid - c.charged, 6) > 0 THEN 'overpaid'
            WHEN round(p.paid - c.charged, 6) < 0 THEN 'underpaid' ELSE 'matched' END AS status
FROM (SELECT order_id, CASE WHEN count(price + freight_value) = count(*) THEN sum(price + freight_value) END AS charged
      FROM stg_order_items WHERE order_id IN (SELECT order_id FROM stg_orders) GROUP BY order_id) c
FULL JOIN (SELECT order_id, sum(payment_value) AS paid FROM stg_payments GROUP BY order_id) p
  ON c.order_id = p.order_id
""")

LATE_DELIVERY_RATE_BY_STATE_SQL = _q("""
SELECT c.customer_state, CAST(year(o.purchase_ts) AS INTEGER) AS year,
       CAST(month(o.purchase_ts) AS INTEGER) AS month, count(*) AS delivered_orders,
       count(*) FILTER (WHERE CAST(o.delivered_ts AS DATE) > CAST(o.estimated_delivery_ts AS DATE)) AS late_orders,
       count(*) FILTER (WHERE CAST(o.delivered_ts AS DATE) > CAST(o.estimated_delivery_ts AS DATE)) / count(*) AS late_share
FROM (SELECT DISTINCT ON (order_id) * FROM stg_orders WHERE delivered_ts IS NOT NULL) o
LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM dim_customer) c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3
""")

REPEAT_CUSTOMER_SHARE_SQL = _q("""
SELECT CAST(year(first_ts) AS INTEGER) AS year, CAST(month(first_ts) AS INTEGER) AS month,
       count(*) AS new_customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers,
       count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_share
FROM (SELECT p.customer_unique_id, min(o.purchase_ts) AS first_ts, count(DISTINCT o.order_id) AS orders
      FROM stg_orders o
      JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM dim_customer
            WHERE customer_unique_id IS NOT NULL) p ON o.customer_id = p.customer_id
      GROUP BY p.customer_unique_id)
WHERE first_ts IS NOT NULL
GROUP BY 1, 2
""")

SELLER_STATE_REVENUE_SQL = _q("""
SELECT s.seller_state, sum(f.price) AS revenue, count(*) AS item_rows, count(DISTINCT f.seller_id) AS sellers
FROM fact_orders f
LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM raw_sellers WHERE seller_id IS NOT NULL) s
  ON f.seller_id = s.seller_id
GROUP BY s.seller_state
""")

DASHBOARD_REFRESH_SQL = _q("""
SELECT 'monthly_revenue' AS visual,
       CASE WHEN year(order_date) IS NULL THEN NULL
            ELSE printf('%04d-%02d', year(order_date), month(order_date)) END AS label,
       sum(price) AS value
FROM fact_orders GROUP BY 2
UNION ALL
SELECT 'top_categories', product_category_name, revenue
FROM (SELECT p.product_category_name, sum(f.price) AS revenue
      FROM fact_orders f LEFT JOIN dim_product p ON f.product_id = p.product_id
      GROUP BY p.product_category_name
      ORDER BY revenue DESC NULLS LAST, product_category_name ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'revenue_by_state', c.customer_state, sum(f.price)
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_state
UNION ALL SELECT 'kpi', 'total_revenue', sum(price) FROM fact_orders
UNION ALL SELECT 'kpi', 'order_count', count(DISTINCT order_id) FROM fact_orders
UNION ALL SELECT 'kpi', 'avg_delivery_days', avg(delivery_days) FROM fact_orders
""")

FREIGHT_SHARE_BY_CATEGORY_SQL = _q("""
SELECT p.product_category_name, CAST(year(f.order_date) AS INTEGER) AS year,
       CAST(month(f.order_date) AS INTEGER) AS month, sum(f.price) AS revenue,
       sum(f.freight_value) AS freight,
       sum(f.freight_value) / CASE WHEN sum(f.price) <> 0 THEN sum(f.price) END AS freight_share
FROM fact_orders f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
""")

PAYMENT_TYPE_BY_STATE_SQL = _q("""
SELECT c.customer_state, pay.payment_type, count(*) AS payment_rows, sum(pay.payment_value) AS total_value
FROM stg_payments pay
LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM stg_orders) o ON pay.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM dim_customer) c ON o.customer_id = c.customer_id
GROUP BY 1, 2
""")

SELLER_HANDOVER_SQL = """
SELECT i.seller_id, count(*) AS handed_items,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_items,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) / count(*) AS late_share
FROM raw_order_items i
JOIN (SELECT order_id, min(order_delivered_carrier_date) AS order_delivered_carrier_date
      FROM raw_orders GROUP BY order_id) o ON i.order_id = o.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL
GROUP BY i.seller_id
"""

# One raw row per key: the fewest NULLs first, then the smallest values.
LEDGER_CTES = """
WITH counted_items AS (
  SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
    (product_id IS NULL)::INT + (seller_id IS NULL)::INT + (shipping_limit_date IS NULL)::INT + (price IS NULL)::INT
      + (freight_value IS NULL)::INT,
    product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, price NULLS LAST, freight_value NULLS LAST) = 1
), counted_orders AS (
  SELECT * FROM raw_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    (customer_id IS NULL)::INT + (order_status IS NULL)::INT + (order_purchase_timestamp IS NULL)::INT
      + (order_approved_at IS NULL)::INT + (order_delivered_carrier_date IS NULL)::INT
      + (order_delivered_customer_date IS NULL)::INT + (order_estimated_delivery_date IS NULL)::INT,
    customer_id NULLS LAST, order_status NULLS LAST, order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
    order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST, order_estimated_delivery_date NULLS LAST) = 1
), counted_customers AS (
  SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
    (customer_unique_id IS NULL)::INT + (customer_zip_code_prefix IS NULL)::INT + (customer_city IS NULL)::INT
      + (customer_state IS NULL)::INT,
    customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) = 1
), counted_products AS (
  SELECT * FROM raw_products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    (product_category_name IS NULL)::INT + (product_name_lenght IS NULL)::INT + (product_description_lenght IS NULL)::INT
      + (product_photos_qty IS NULL)::INT + (product_weight_g IS NULL)::INT + (product_length_cm IS NULL)::INT
      + (product_height_cm IS NULL)::INT + (product_width_cm IS NULL)::INT,
    product_category_name NULLS LAST) = 1
), counted_sellers AS (
  SELECT * FROM raw_sellers WHERE seller_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY
    (seller_zip_code_prefix IS NULL)::INT + (seller_city IS NULL)::INT + (seller_state IS NULL)::INT,
    seller_zip_code_prefix NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST) = 1
), item_ledger AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, c.customer_unique_id, c.customer_state, i.product_id,
         CASE WHEN p.product_id IS NOT NULL THEN coalesce(p.product_category_name, 'unknown') END AS product_category_name,
         i.seller_id, s.seller_state, CAST(o.order_purchase_timestamp AS DATE) AS order_date, o.order_status,
         CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
           AS delivery_days,
         i.price, i.freight_value
  FROM counted_items i
  LEFT JOIN counted_orders o ON i.order_id = o.order_id
  LEFT JOIN counted_customers c ON o.customer_id = c.customer_id
  LEFT JOIN counted_products p ON i.product_id = p.product_id
  LEFT JOIN counted_sellers s ON i.seller_id = s.seller_id
)
"""

ITEM_LEDGER_SQL = LEDGER_CTES + "SELECT * FROM item_ledger"

CUSTOMER_RFM_SQL = LEDGER_CTES + """
, persons AS (
  SELECT customer_unique_id, max(order_date) AS last_date, count(DISTINCT order_id) AS order_count,
         round(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0), 2) AS total_spend
  FROM item_ledger WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT customer_unique_id, CAST(date_diff('day', last_date, max(last_date) OVER ()) AS INTEGER) AS recency_days, order_count,
       CAST(total_spend AS DOUBLE) AS total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM persons
"""

ORDER_STAGE_DURATIONS_SQL = LEDGER_CTES + """
, lengths AS (
  SELECT order_purchase_timestamp AS bought, unnest(['approval', 'handover', 'transit', 'total']) AS stage,
         unnest([epoch(order_approved_at) - epoch(order_purchase_timestamp),
                 epoch(order_delivered_carrier_date) - epoch(order_approved_at),
                 epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date),
                 epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)]) / 3600 AS hours
  FROM counted_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT CAST(year(bought) AS INTEGER) AS year, CAST(month(bought) AS INTEGER) AS month, stage, count(*) AS orders,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM lengths WHERE hours IS NOT NULL GROUP BY 1, 2, 3
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _q("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM fact_orders WHERE product_id IS NOT NULL),
each_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each_product x ON a.product_id = x.product_id JOIN each_product y ON b.product_id = y.product_id
GROUP BY 1, 2
""")

RAW_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{key}' AS relation, count(*) AS child_rows, count(*) FILTER ({key} IS NULL) AS null_rows,
       count(*) FILTER ({key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
       (SELECT count(DISTINCT {key}) FROM {parent}
        WHERE {key} NOT IN (SELECT {key} FROM raw_{child} WHERE {key} IS NOT NULL)) AS unused_parents
FROM raw_{child}"""
    for child, key, parent in (
        ("orders", "customer_id", "raw_customers"),
        ("order_items", "order_id", "raw_orders"),
        ("order_items", "product_id", "raw_products"),
        ("order_items", "seller_id", "raw_sellers"),
        ("payments", "order_id", "raw_orders"),
    )
)

INSTALMENT_CASH_FLOW_SQL = LEDGER_CTES + """
, counted_payments AS (
  SELECT * FROM raw_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY
    (payment_type IS NULL)::INT + (payment_installments IS NULL)::INT + (payment_value IS NULL)::INT,
    payment_type NULLS LAST, payment_installments NULLS LAST, payment_value NULLS LAST) = 1
), paid AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS bought, payment_type,
         CAST(round(payment_value * 100) AS BIGINT) AS cents,
         CASE WHEN payment_installments BETWEEN 1 AND 99 THEN payment_installments ELSE 1 END AS n
  FROM counted_payments JOIN counted_orders USING (order_id)
  WHERE payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), due AS (
  SELECT bought, payment_type, cents, n, unnest(range(n)) AS later FROM paid
)
SELECT CAST(year(bought + to_months(CAST(later AS INTEGER))) AS INTEGER) AS year,
       CAST(month(bought + to_months(CAST(later AS INTEGER))) AS INTEGER) AS month, payment_type, count(*) AS instalments,
       CAST(sum(cents // n + CASE WHEN later = 0 THEN cents % n ELSE 0 END) AS DOUBLE) / 100 AS amount
FROM due GROUP BY 1, 2, 3
"""

ORDER_BACKLOG_SQL = LEDGER_CTES + """
, known AS (
  SELECT customer_state, CAST(order_purchase_timestamp AS DATE) AS placed, CAST(order_estimated_delivery_date AS DATE) AS promised,
         CASE WHEN order_delivered_customer_date IS NOT NULL
              THEN greatest(CAST(order_delivered_customer_date AS DATE), CAST(order_purchase_timestamp AS DATE)) END AS arrived
  FROM counted_orders LEFT JOIN counted_customers USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL
    AND (order_delivered_customer_date IS NOT NULL
         OR coalesce(lower(trim(order_status)), '') NOT IN ('delivered', 'canceled', 'unavailable'))
), days AS (
  SELECT DISTINCT customer_state, CAST(day AS DATE) AS day
  FROM known, (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS day FROM known)
)
SELECT d.customer_state, d.day, count(*) FILTER (placed = day) AS placed, count(*) FILTER (arrived = day) AS delivered,
       count(*) FILTER (placed <= day AND (arrived IS NULL OR arrived > day)) AS still_open,
       count(*) FILTER (placed <= day AND (arrived IS NULL OR arrived > day) AND promised < day) AS overdue
FROM days d JOIN known k ON d.customer_state IS NOT DISTINCT FROM k.customer_state GROUP BY 1, 2
"""
