"""Reference SQL for the jobs, written for DuckDB over the raw landing tables.

Each constant states in plain SQL what one job returns, reading the twelve raw
tables as views under their own names. Tests run both and compare the rows.
Keys are recomputed with ``row_number``; integer and decimal sums are cast to
the types the jobs return, because DuckDB widens them.
"""

from __future__ import annotations

# Folder dates taken from landing paths.
ORDER_FOLDER = "CAST(regexp_extract(source_file, 'OrderDatePartition=([^/]*)', 1) AS DATE)"
LINE_FOLDER = "CAST(regexp_extract(source_file, 'OrderDate=([^/]*)', 1) AS DATE)"
EXTRACT_FOLDER = "regexp_extract(source_file, 'landing/changes/([^/]*)', 1)"

GEOGRAPHY = """
geo AS (
  SELECT c.city_id, c.city_name, p.state_province_code, p.state_province_name, p.sales_territory,
         k.country_name, k.continent, k.region, k.subregion
  FROM cities c
  LEFT JOIN state_provinces p ON p.state_province_id = c.state_province_id
  LEFT JOIN countries k ON k.country_id = p.country_id)"""

DIM_CUSTOMER = f"""
WITH {GEOGRAPHY}
SELECT CAST(row_number() OVER (ORDER BY a.customer_id) AS BIGINT) AS CustomerKey,
  a.customer_id AS CustomerID, a.customer_name AS CustomerName,
  cc.code_name AS CustomerCategoryName, bg.code_name AS BuyingGroupName, dm.code_name AS DeliveryMethodName,
  g.city_name AS DeliveryCityName, g.state_province_name AS DeliveryStateProvinceName,
  g.sales_territory AS DeliverySalesTerritory, g.country_name AS DeliveryCountry,
  g.continent AS DeliveryContinent, g.region AS DeliveryRegion, g.subregion AS DeliverySubregion,
  DATE '2013-01-01' AS ValidFromDate
FROM customer_accounts a
LEFT JOIN geo g ON g.city_id = a.delivery_city_id
LEFT JOIN reference_codes cc ON cc.code_set = 'customer_category' AND cc.code_id = a.customer_category_id
LEFT JOIN reference_codes bg ON bg.code_set = 'buying_group' AND bg.code_id = a.buying_group_id
LEFT JOIN reference_codes dm ON dm.code_set = 'delivery_method' AND dm.code_id = a.delivery_method_id"""

DIM_STOCK_ITEM = """
SELECT CAST(row_number() OVER (ORDER BY s.stock_item_id) AS BIGINT) AS StockItemKey,
  s.stock_item_id AS StockItemID, s.stock_item_name AS StockItemName, s.lead_time_days AS LeadTimeDays,
  co.code_name AS ColorName, op.code_name AS OuterPackageTypeName, DATE '2013-01-01' AS ValidFromDate
FROM stock_items s
LEFT JOIN reference_codes co ON co.code_set = 'color' AND co.code_id = s.color_id
LEFT JOIN reference_codes op ON op.code_set = 'package_type' AND op.code_id = s.outer_package_id"""

DIM_SUPPLIER = """
SELECT CAST(row_number() OVER (ORDER BY s.supplier_id) AS BIGINT) AS SupplierKey,
  s.supplier_id AS SupplierID, s.supplier_name AS SupplierName, sc.code_name AS SupplierCategoryName,
  DATE '2013-01-01' AS ValidFromDate
FROM purchasing_suppliers s
LEFT JOIN reference_codes sc ON sc.code_set = 'supplier_category' AND sc.code_id = s.supplier_category_id"""

DIM_DATE = """
SELECT CAST(date_key AS INTEGER) AS DateKey, CAST(calendar_date AS DATE) AS Date,
  CAST(day_of_month AS SMALLINT) AS Day, CAST(week_day AS SMALLINT) AS WeekDay, week_day_name AS WeekDayName,
  CAST(month_number AS SMALLINT) AS Month, month_name AS MonthName, CAST(quarter AS SMALLINT) AS Quarter,
  CAST(calendar_year AS SMALLINT) AS Year
FROM calendar_days"""

FLATTEN_CUSTOMERS = f"""
WITH {GEOGRAPHY}
SELECT a.customer_id AS CustomerID, a.customer_name AS CustomerName, a.account_opened_date AS AccountOpenedDate,
  a.credit_limit AS CreditLimit, a.payment_days AS PaymentDays, g.city_name AS CityNameDelivery,
  g.state_province_code AS StateProvinceCodeDelivery, g.state_province_name AS StateProvinceNameDelivery,
  g.sales_territory AS SalesTerritoryDelivery, g.country_name AS CountryDelivery, g.continent AS ContinentDelivery,
  g.region AS RegionDelivery, g.subregion AS SubregionDelivery, p.full_name AS PrimaryContactPersonName,
  cc.code_name AS CustomerCategoryName, bg.code_name AS BuyingGroupName, dm.code_name AS DeliveryMethodName
FROM customer_accounts a
LEFT JOIN geo g ON g.city_id = a.delivery_city_id
LEFT JOIN contact_people p ON p.person_id = a.primary_contact_person_id
LEFT JOIN reference_codes cc ON cc.code_set = 'customer_category' AND cc.code_id = a.customer_category_id
LEFT JOIN reference_codes bg ON bg.code_set = 'buying_group' AND bg.code_id = a.buying_group_id
LEFT JOIN reference_codes dm ON dm.code_set = 'delivery_method' AND dm.code_id = a.delivery_method_id"""

FLATTEN_STOCK_ITEMS = """
SELECT s.stock_item_id AS StockItemID, s.stock_item_name AS StockItemName, s.lead_time_days AS LeadTimeDays,
  s.tax_rate AS TaxRate, s.unit_price AS UnitPrice, s.search_details AS SearchDetails,
  up.code_name AS PackageTypeNameUnit, op.code_name AS PackageTypeNameOuter, co.code_name AS ColorName,
  su.supplier_name AS SupplierName, su.payment_days AS PaymentDays, sc.code_name AS SupplierCategoryName
FROM stock_items s
LEFT JOIN reference_codes up ON up.code_set = 'package_type' AND up.code_id = s.unit_package_id
LEFT JOIN reference_codes op ON op.code_set = 'package_type' AND op.code_id = s.outer_package_id
LEFT JOIN reference_codes co ON co.code_set = 'color' AND co.code_id = s.color_id
LEFT JOIN purchasing_suppliers su ON su.supplier_id = s.supplier_id
LEFT JOIN reference_codes sc ON sc.code_set = 'supplier_category' AND sc.code_id = su.supplier_category_id"""

# Keys of the first batches, the raw pairs of lines and orders, and the fact.
FACT_INPUTS = f"""
dc AS (SELECT customer_id AS CustomerID, row_number() OVER (ORDER BY customer_id) AS CustomerKey
       FROM customer_accounts),
ds AS (SELECT stock_item_id AS StockItemID, supplier_id AS ItemSupplierID,
              row_number() OVER (ORDER BY stock_item_id) AS StockItemKey FROM stock_items),
dsu AS (SELECT supplier_id AS SupplierID, row_number() OVER (ORDER BY supplier_id) AS SupplierKey
        FROM purchasing_suppliers),
o AS (SELECT order_id, customer_id, order_date, {ORDER_FOLDER} AS ofd FROM sales_orders),
l AS (SELECT order_line_id, order_id, stock_item_id, quantity, unit_price, {LINE_FOLDER} AS lfd
      FROM sales_order_lines),
pairs AS (
  SELECT CAST(dc.CustomerKey AS BIGINT) AS CustomerKey,
    CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS OrderDateKey,
    CAST(ds.StockItemKey AS BIGINT) AS StockItemKey, ds.ItemSupplierID,
    o.order_id AS OrderID, l.order_line_id AS OrderLineID, l.quantity AS SalesOrderQuantity,
    l.unit_price AS SalesOrderUnitPrice, o.ofd AS SalesOrderPathDate, l.lfd AS LineFolderDate,
    o.order_date AS OrderDate
  FROM l JOIN o ON l.order_id = o.order_id
  LEFT JOIN dc ON dc.CustomerID = o.customer_id
  LEFT JOIN ds ON ds.StockItemID = l.stock_item_id),
fact AS (
  SELECT p.*, CAST(dsu.SupplierKey AS BIGINT) AS SupplierKey
  FROM pairs p LEFT JOIN dsu ON dsu.SupplierID = p.ItemSupplierID)"""

FACT_COLUMNS = ("CustomerKey, OrderDateKey, StockItemKey, SupplierKey, OrderID, OrderLineID, "
                "SalesOrderQuantity, SalesOrderUnitPrice")

FACT_INITIAL_LOAD = f"WITH {FACT_INPUTS} SELECT {FACT_COLUMNS} FROM fact"
FACT_SALES_WITH_PATH_DATE = f"WITH {FACT_INPUTS} SELECT {FACT_COLUMNS}, SalesOrderPathDate FROM fact"
FACT_DAILY_LOAD = (f"WITH {FACT_INPUTS} SELECT {FACT_COLUMNS} FROM fact "
                   "WHERE LineFolderDate = DATE '2021-04-19' AND SalesOrderPathDate = DATE '2021-04-19'")
FACT_MANUAL_DAY_LOAD = (
    f"WITH {FACT_INPUTS} SELECT CustomerKey, OrderDate, StockItemKey, SupplierKey, OrderID, OrderLineID, "
    "SalesOrderQuantity, SalesOrderUnitPrice FROM fact "
    "WHERE LineFolderDate = DATE '2021-04-18' AND SalesOrderPathDate = DATE '2021-04-18'")


def supplier_history(extract_filter: str = "TRUE") -> str:
    """CTEs ``hist``: batch 01 plus the chosen extracts, keys continued, intervals derived."""
    return f"""
feed AS (SELECT supplier_id AS SupplierID, supplier_name AS SupplierName,
                supplier_category_id AS SupplierCategoryID, valid_from AS ValidFrom,
                CAST({EXTRACT_FOLDER} AS DATE) AS ExtractDate FROM supplier_changes),
base AS (SELECT row_number() OVER (ORDER BY s.supplier_id) AS SupplierKey, s.supplier_id AS SupplierID,
                s.supplier_name AS SupplierName, sc.code_name AS SupplierCategoryName,
                DATE '2013-01-01' AS ValidFromDate
         FROM purchasing_suppliers s
         LEFT JOIN reference_codes sc ON sc.code_set = 'supplier_category' AND sc.code_id = s.supplier_category_id),
vers AS (SELECT (SELECT count(*) FROM purchasing_suppliers)
                + row_number() OVER (ORDER BY f.ExtractDate, f.SupplierID NULLS FIRST, f.ValidFrom NULLS FIRST,
                                     f.SupplierName NULLS FIRST, f.SupplierCategoryID NULLS FIRST) AS SupplierKey,
                f.SupplierID, f.SupplierName, sc.code_name AS SupplierCategoryName,
                CAST(f.ValidFrom AS DATE) AS ValidFromDate
         FROM feed f
         LEFT JOIN reference_codes sc ON sc.code_set = 'supplier_category' AND sc.code_id = f.SupplierCategoryID
         WHERE {extract_filter}),
dim AS (SELECT * FROM base UNION ALL SELECT * FROM vers),
hist AS (SELECT CAST(SupplierKey AS BIGINT) AS SupplierKey, SupplierID, SupplierName, SupplierCategoryName,
                ValidFromDate,
                coalesce(lead(ValidFromDate) OVER (PARTITION BY SupplierID ORDER BY SupplierKey) - 1,
                         DATE '2099-01-01') AS ValidToDate,
                CASE WHEN row_number() OVER (PARTITION BY SupplierID ORDER BY SupplierKey DESC) = 1
                     THEN 'Y' ELSE 'N' END AS ActiveMember
         FROM dim)"""


CHANGE_ONLY = "f.ExtractDate = DATE '2021-06-22'"
HIST_COLUMNS = "SupplierKey, SupplierID, SupplierName, SupplierCategoryName, ValidFromDate, ValidToDate, ActiveMember"

SCD2_APPEND_SUPPLIER_CHANGES = (f"WITH {supplier_history(CHANGE_ONLY)} SELECT CAST(SupplierKey AS BIGINT) AS SupplierKey, "
                                "SupplierID, SupplierName, SupplierCategoryName, ValidFromDate FROM vers")
SCD2_SUPPLIER_HISTORY = f"WITH {supplier_history(CHANGE_ONLY)} SELECT {HIST_COLUMNS} FROM hist"
SUPPLIER_VERSIONS = (f"WITH {supplier_history(CHANGE_ONLY)} SELECT SupplierKey, SupplierID, SupplierName, "
                     "SupplierCategoryName, ValidFromDate FROM hist WHERE SupplierID IN (5, 14)")
SUPPLIER_HISTORY = f"WITH {supplier_history(CHANGE_ONLY)} SELECT {HIST_COLUMNS} FROM hist WHERE SupplierID IN (1, 5, 14)"
SUPPLIER_HISTORY_REPLAY = f"WITH {supplier_history()} SELECT {HIST_COLUMNS} FROM hist"


def _as_of(hist_filter: str, pairs_filter: str) -> str:
    return f"""WITH {FACT_INPUTS}, {supplier_history(hist_filter)}
SELECT p.CustomerKey, p.OrderDateKey, p.StockItemKey, h.SupplierKey, p.OrderID, p.OrderLineID,
  p.SalesOrderQuantity, p.SalesOrderUnitPrice
FROM pairs p
LEFT JOIN hist h ON h.SupplierID = p.ItemSupplierID AND p.OrderDate BETWEEN h.ValidFromDate AND h.ValidToDate
WHERE {pairs_filter}"""


FACT_DAILY_LOAD_SCD2 = _as_of(CHANGE_ONLY, "p.LineFolderDate = DATE '2021-06-22' AND p.SalesOrderPathDate = DATE '2021-06-22'")
FACT_FULL_LOAD_SCD2 = _as_of("TRUE", "TRUE")
FACT_BACKFILL_DAILY = _as_of("TRUE", "p.LineFolderDate = p.SalesOrderPathDate")
WAREHOUSE_DAILY_RUN = _as_of("f.ExtractDate <= DATE '2021-06-22'",
                             "p.LineFolderDate = DATE '2021-06-22' AND p.SalesOrderPathDate = DATE '2021-06-22'")

POINT_IN_TIME_SUPPLIER_KEYS = f"""WITH {supplier_history()},
o AS (SELECT order_id, order_date FROM sales_orders),
l AS (SELECT order_line_id, order_id, stock_item_id FROM sales_order_lines)
SELECT l.order_line_id AS OrderLineID, o.order_id AS OrderID, o.order_date AS OrderDate,
  s.supplier_id AS SupplierID, h.SupplierKey
FROM l JOIN o ON l.order_id = o.order_id
LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
LEFT JOIN hist h ON h.SupplierID = s.supplier_id AND o.order_date BETWEEN h.ValidFromDate AND h.ValidToDate"""

SCD_INTERVAL_ANOMALIES = f"""WITH {supplier_history()},
v AS (SELECT * FROM hist WHERE ValidToDate >= ValidFromDate)
SELECT SupplierKey, SupplierID, ValidFromDate, ValidToDate, 'empty' AS Anomaly FROM hist
  WHERE ValidToDate = ValidFromDate - 1
UNION ALL
SELECT SupplierKey, SupplierID, ValidFromDate, ValidToDate, 'inverted' FROM hist WHERE ValidToDate < ValidFromDate - 1
UNION ALL
SELECT DISTINCT a.SupplierKey, a.SupplierID, a.ValidFromDate, a.ValidToDate, 'overlap' FROM v a JOIN v b
  ON a.SupplierID = b.SupplierID AND a.SupplierKey <> b.SupplierKey
  AND a.ValidFromDate <= b.ValidToDate AND b.ValidFromDate <= a.ValidToDate"""

MONEY = "DECIMAL(28,2)"

SALES_BY_MONTH = f"""WITH {FACT_INPUTS},
d AS ({DIM_DATE})
SELECT d.Year AS SalesYear, d.Month AS SalesMonth, CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity,
  CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS SalesOrderUnitPrice,
  CAST(count(DISTINCT f.OrderID) AS BIGINT) AS SalesOrderTotal
FROM fact f JOIN d ON d.DateKey = f.OrderDateKey
GROUP BY d.Year, d.Month"""
WAREHOUSE_INITIAL_BUILD = SALES_BY_MONTH

SALES_BY_TERRITORY = f"""WITH {FACT_INPUTS},
c AS ({DIM_CUSTOMER})
SELECT c.DeliverySalesTerritory, CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity,
  CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS SalesOrderUnitPrice,
  CAST(count(DISTINCT f.OrderID) AS BIGINT) AS SalesOrderTotal
FROM fact f JOIN c ON c.CustomerKey = f.CustomerKey
GROUP BY c.DeliverySalesTerritory"""

SALES_BY_SUPPLIER = f"""WITH {FACT_INPUTS},
s AS ({DIM_SUPPLIER})
SELECT s.SupplierName, CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity,
  CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS SalesOrderUnitPrice
FROM fact f JOIN s ON s.SupplierKey = f.SupplierKey
GROUP BY s.SupplierName"""

SALES_BY_YEAR_CUSTOMER_CATEGORY = f"""WITH {FACT_INPUTS},
c AS ({DIM_CUSTOMER})
SELECT CAST(floor(f.OrderDateKey / 10000) AS INTEGER) AS SalesYear, c.CustomerCategoryName,
  CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity,
  CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS SalesOrderUnitPrice,
  CAST(count(DISTINCT f.OrderID) AS BIGINT) AS SalesOrderTotal
FROM fact f JOIN c ON c.CustomerKey = f.CustomerKey
GROUP BY 1, 2"""

SALES_BY_HISTORICAL_SUPPLIER_CATEGORY = f"""WITH fl AS ({FACT_FULL_LOAD_SCD2}), {supplier_history()}
SELECT CAST(floor(f.OrderDateKey / 10000) AS INTEGER) AS SalesYear, h.SupplierCategoryName,
  CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity,
  CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS SalesOrderUnitPrice,
  CAST(count(DISTINCT f.OrderID) AS BIGINT) AS SalesOrderTotal
FROM fl f JOIN hist h ON h.SupplierKey = f.SupplierKey
GROUP BY 1, 2"""

TOP_STOCK_ITEMS_PER_YEAR = f"""WITH {FACT_INPUTS},
s AS ({DIM_STOCK_ITEM}),
per AS (SELECT CAST(floor(f.OrderDateKey / 10000) AS INTEGER) AS SalesYear, s.StockItemID, s.StockItemName,
               CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity
        FROM fact f JOIN s ON s.StockItemKey = f.StockItemKey
        WHERE f.OrderDateKey IS NOT NULL
        GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY SalesYear
                                        ORDER BY SalesOrderQuantity DESC NULLS LAST, StockItemID) AS INTEGER) AS Rank
      FROM per)
SELECT SalesYear, Rank, StockItemID, StockItemName, SalesOrderQuantity FROM r WHERE Rank <= 10"""

ORDERS_PER_YEAR = """
SELECT CAST(year(order_date) AS INTEGER) AS OrderDateYear, CAST(count(order_date) AS BIGINT) AS TotalOrderCount
FROM sales_orders GROUP BY 1"""

LINES_BY_COLOUR = f"""
SELECT coalesce(c.code_name, 'No Colour') AS ColourName,
  CAST(sum(l.quantity) AS BIGINT) AS TotalOrderLineQuantity,
  CAST(sum(l.unit_price) AS {MONEY}) AS TotalOrderLineUnitPrice
FROM sales_order_lines l
JOIN stock_items s ON s.stock_item_id = l.stock_item_id
LEFT JOIN reference_codes c ON c.code_set = 'color' AND c.code_id = s.color_id
GROUP BY 1"""

LINES_BY_YEAR_SUPPLIER_CATEGORY = f"""
SELECT CAST(year(o.order_date) AS INTEGER) AS OrderDateYear, c.code_name AS SupplierCategoryName,
  CAST(sum(l.quantity) AS BIGINT) AS TotalOrderLineQuantity,
  CAST(sum(l.unit_price) AS {MONEY}) AS TotalOrderLineUnitPrice
FROM sales_order_lines l
JOIN sales_orders o ON o.order_id = l.order_id
JOIN stock_items s ON s.stock_item_id = l.stock_item_id
JOIN purchasing_suppliers su ON su.supplier_id = s.supplier_id
JOIN reference_codes c ON c.code_set = 'supplier_category' AND c.code_id = su.supplier_category_id
GROUP BY 1, 2"""

ORDERS_ON_DATE = """
SELECT CAST(count(*) AS BIGINT) AS TotalOrderCount FROM sales_orders WHERE order_date = DATE '2017-02-16'"""

ORDERS_IN_FOLDER = f"""
SELECT CAST(year(order_date) AS INTEGER) AS OrderDateYear, CAST(count(order_date) AS BIGINT) AS TotalOrderCount
FROM sales_orders WHERE {ORDER_FOLDER} = DATE '2017-02-16' GROUP BY 1"""

LINES_BY_CATEGORY_PACKAGE = f"""WITH fc AS ({FLATTEN_CUSTOMERS}), fs AS ({FLATTEN_STOCK_ITEMS})
SELECT fc.CustomerCategoryName, fs.PackageTypeNameUnit,
  CAST(sum(l.quantity) AS BIGINT) AS TotalOrderLineQuantity,
  CAST(sum(l.unit_price) AS {MONEY}) AS TotalOrderLineUnitPrice
FROM sales_order_lines l
JOIN sales_orders o ON o.order_id = l.order_id
JOIN fc ON fc.CustomerID = o.customer_id
JOIN fs ON fs.StockItemID = l.stock_item_id
GROUP BY 1, 2"""

ORDERS_WITH_PATH_DATE = f"""
SELECT order_id AS OrderID, customer_id AS CustomerID, order_date AS OrderDate, {ORDER_FOLDER} AS FilePathDate
FROM sales_orders"""

ORDER_LINES_WITH_PATH_DATE = f"""
SELECT order_line_id AS OrderLineID, order_id AS OrderID, stock_item_id AS StockItemID, quantity AS Quantity,
  unit_price AS UnitPrice, {LINE_FOLDER} AS FilePathDate
FROM sales_order_lines"""

SUPPLIER_FEED_WITH_EXTRACT_DATE = f"""
SELECT supplier_id AS SupplierID, supplier_name AS SupplierName, supplier_category_id AS SupplierCategoryID,
  valid_from AS ValidFrom, {EXTRACT_FOLDER} AS FilePathDate
FROM supplier_changes"""

STATE_PROVINCES_TYPED = """
SELECT state_province_id AS StateProvinceID, state_province_code AS StateProvinceCode,
  state_province_name AS StateProvinceName, country_id AS CountryID, sales_territory AS SalesTerritory,
  CAST(latest_recorded_population AS INTEGER) AS LatestRecordedPopulation
FROM state_provinces"""

COUNTRIES_BY_POSITION = """
SELECT country_id AS CountryID, country_name AS Country, iso_alpha3_code AS IsoCode3, country_type AS CountryType,
  CAST(latest_recorded_population AS INTEGER) AS LatestRecordedPopulation, continent AS Continent,
  region AS Region, subregion AS Subregion
FROM countries"""

SOURCE_ENTITY_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS entity, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("sales_orders", "sales_order_lines", "customer_accounts", "contact_people", "stock_items",
              "purchasing_suppliers", "supplier_changes", "cities", "state_provinces", "countries",
              "reference_codes", "calendar_days"))

ORDER_DATE_PROFILE = """
SELECT 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) - count(order_date) AS BIGINT) AS null_count,
  CAST(count(DISTINCT order_date) AS BIGINT) AS distinct_count,
  min(order_date) AS min_value, max(order_date) AS max_value
FROM sales_orders"""

REPEATED_ORDER_LINES = """
SELECT order_line_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT last_edited_when) AS BIGINT) AS versions,
  CAST(count(DISTINCT source_file) AS BIGINT) AS folders
FROM sales_order_lines GROUP BY order_line_id HAVING count(*) >= 2"""

LATE_ARRIVING_ORDERS = f"""
WITH o AS (SELECT order_date, {ORDER_FOLDER} AS folder_date FROM sales_orders)
SELECT folder_date, CAST(count(*) AS BIGINT) AS late_rows,
  CAST(max(folder_date - order_date) AS INTEGER) AS max_days_late
FROM o WHERE order_date IS NOT NULL AND order_date < folder_date GROUP BY folder_date"""

CURRENT_ORDERS = f"""
SELECT DISTINCT ON (order_id) *, {ORDER_FOLDER} AS folder_date
FROM sales_orders ORDER BY order_id, last_edited_when DESC"""

CURRENT_ORDER_LINES = f"""
SELECT DISTINCT ON (order_line_id) *, {LINE_FOLDER} AS folder_date
FROM sales_order_lines ORDER BY order_line_id, last_edited_when DESC"""

ORDERS_WITHOUT_LINES = f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS order_rows, min({ORDER_FOLDER}) AS first_folder_date
FROM sales_orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order_lines l WHERE l.order_id = o.order_id)
GROUP BY order_id"""

DAILY_VS_INITIAL_RECONCILIATION = f"""
WITH l AS (SELECT order_id, {LINE_FOLDER} AS lfd FROM sales_order_lines),
o AS (SELECT order_id, {ORDER_FOLDER} AS ofd FROM sales_orders)
SELECT l.lfd AS folder_date, CAST(count(*) AS BIGINT) AS initial_rows,
  CAST(count(*) FILTER (WHERE l.lfd = o.ofd) AS BIGINT) AS daily_rows,
  CAST(count(*) - count(*) FILTER (WHERE l.lfd = o.ofd) AS BIGINT) AS missed_rows
FROM l JOIN o ON l.order_id = o.order_id GROUP BY l.lfd"""

FACT_LOAD_EXCEPTIONS = f"""
WITH bad_orders AS (
  SELECT o.order_id, max(CASE WHEN c.customer_id IS NULL THEN 1 ELSE 0 END) AS bad
  FROM sales_orders o LEFT JOIN customer_accounts c ON c.customer_id = o.customer_id GROUP BY o.order_id),
x AS (
  SELECT l.order_line_id AS OrderLineID, l.order_id AS OrderID, l.stock_item_id AS StockItemID,
    {LINE_FOLDER.replace('source_file', 'l.source_file')} AS FilePathDate,
    CASE WHEN b.order_id IS NULL THEN 'no_order'
         WHEN s.stock_item_id IS NULL THEN 'no_stock_item'
         WHEN su.supplier_id IS NULL THEN 'no_supplier'
         WHEN b.bad = 1 THEN 'no_customer' END AS Reason
  FROM sales_order_lines l
  LEFT JOIN bad_orders b ON b.order_id = l.order_id
  LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
  LEFT JOIN purchasing_suppliers su ON su.supplier_id = s.supplier_id)
SELECT * FROM x WHERE Reason IS NOT NULL"""

BACKDATED_SUPPLIER_CHANGES = f"""
WITH r AS (SELECT supplier_id AS SupplierID, CAST({EXTRACT_FOLDER} AS DATE) AS ExtractDate,
                  CAST(valid_from AS DATE) AS ValidFromDate FROM supplier_changes),
m AS (SELECT a.SupplierID, a.ExtractDate, a.ValidFromDate,
             (SELECT max(b.ValidFromDate) FROM r b
              WHERE b.SupplierID = a.SupplierID AND b.ExtractDate < a.ExtractDate) AS LatestEarlierDate
      FROM r a)
SELECT * FROM m WHERE ValidFromDate < LatestEarlierDate"""

SUPPLIER_EXTRACT_SUMMARY = f"""
WITH f AS (SELECT *, CAST({EXTRACT_FOLDER} AS DATE) AS extract_date FROM supplier_changes),
firsts AS (SELECT supplier_id, min(extract_date) AS extract_date FROM f WHERE supplier_id IS NOT NULL
           GROUP BY supplier_id),
new AS (SELECT extract_date, count(*) AS n FROM firsts
        WHERE supplier_id NOT IN (SELECT supplier_id FROM purchasing_suppliers WHERE supplier_id IS NOT NULL)
        GROUP BY extract_date),
d AS (SELECT extract_date, count(*) AS n FROM (SELECT DISTINCT extract_date, supplier_id, supplier_name,
        supplier_category_id, payment_days, valid_from FROM f) GROUP BY extract_date)
SELECT f.extract_date, CAST(count(*) AS BIGINT) AS feed_rows,
  CAST(count(DISTINCT f.supplier_id) AS BIGINT) AS suppliers,
  CAST(coalesce(max(new.n), 0) AS BIGINT) AS new_suppliers,
  CAST(count(*) - max(d.n) AS BIGINT) AS repeated_rows
FROM f LEFT JOIN new ON new.extract_date = f.extract_date JOIN d ON d.extract_date = f.extract_date
GROUP BY f.extract_date"""

ORPHAN_REFERENCE_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{src}.{col}' AS source_column, {col} AS missing_id, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {src} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {tcol} FROM {tgt} WHERE {tcol} IS NOT NULL"
    f"{' AND ' + cond if cond else ''}) GROUP BY {col}"
    for src, col, tgt, tcol, cond in [
        ("sales_orders", "customer_id", "customer_accounts", "customer_id", ""),
        ("sales_order_lines", "order_id", "sales_orders", "order_id", ""),
        ("sales_order_lines", "stock_item_id", "stock_items", "stock_item_id", ""),
        ("stock_items", "supplier_id", "purchasing_suppliers", "supplier_id", ""),
        ("customer_accounts", "delivery_city_id", "cities", "city_id", ""),
        ("cities", "state_province_id", "state_provinces", "state_province_id", ""),
        ("state_provinces", "country_id", "countries", "country_id", ""),
        ("customer_accounts", "customer_category_id", "reference_codes", "code_id", "code_set = 'customer_category'"),
        ("purchasing_suppliers", "supplier_category_id", "reference_codes", "code_id", "code_set = 'supplier_category'"),
        ("stock_items", "color_id", "reference_codes", "code_id", "code_set = 'color'"),
    ])

DIMENSION_KEY_AUDIT = f"""WITH {supplier_history()},
c AS (SELECT row_number() OVER (ORDER BY customer_id) AS k, customer_id AS m, 1 AS a FROM customer_accounts),
s AS (SELECT row_number() OVER (ORDER BY stock_item_id) AS k, stock_item_id AS m, 1 AS a FROM stock_items),
h AS (SELECT SupplierKey AS k, SupplierID AS m, CASE WHEN ActiveMember = 'Y' THEN 1 ELSE 0 END AS a FROM hist),
allrows AS (SELECT 'customer' AS dimension, * FROM c UNION ALL SELECT 'stock_item', * FROM s
            UNION ALL SELECT 'supplier', * FROM h),
act AS (SELECT dimension, count(*) FILTER (WHERE n = 1) AS active_members
        FROM (SELECT dimension, m, sum(a) AS n FROM allrows WHERE m IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT a.dimension, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT k) AS BIGINT) AS distinct_keys,
  CAST(min(k) AS BIGINT) AS min_key, CAST(max(k) AS BIGINT) AS max_key,
  CAST(count(DISTINCT m) AS BIGINT) AS members, CAST(max(act.active_members) AS BIGINT) AS active_members
FROM allrows a JOIN act ON act.dimension = a.dimension GROUP BY a.dimension"""

EXPORT_SCHEMA_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("sales_orders", "sales_order_lines", "customer_accounts", "contact_people", "stock_items",
              "purchasing_suppliers", "supplier_changes", "cities", "state_provinces", "countries",
              "reference_codes", "calendar_days"))

WAREHOUSE_BUILD_WITH_DAILY_LOADS = SALES_BY_MONTH.replace(
    "GROUP BY", """WHERE greatest(f.LineFolderDate, f.SalesOrderPathDate) <= DATE '2021-04-17'
  OR f.LineFolderDate = f.SalesOrderPathDate
GROUP BY""")

RESTATE_FACT_SUPPLIER_KEYS = f"""WITH {FACT_INPUTS}, {supplier_history()},
starts AS (SELECT SupplierID, ValidFromDate, max(SupplierKey) AS SupplierKey FROM hist GROUP BY 1, 2),
rows AS (
  SELECT (SELECT arg_max(s.SupplierKey, s.ValidFromDate) FROM starts s
          WHERE s.SupplierID = p.ItemSupplierID AND s.ValidFromDate <= p.OrderDate) AS SupplierKey, 0 AS b, 1 AS a
  FROM pairs p
  UNION ALL
  SELECT h.SupplierKey, 1, 0 FROM pairs p
  LEFT JOIN hist h ON h.SupplierID = p.ItemSupplierID AND p.OrderDate BETWEEN h.ValidFromDate AND h.ValidToDate)
SELECT CAST(SupplierKey AS BIGINT) AS SupplierKey, CAST(sum(b) AS BIGINT) AS RowsBefore,
  CAST(sum(a) AS BIGINT) AS RowsAfter
FROM rows GROUP BY 1"""

ORDER_FULFILMENT_SNAPSHOT = f"""WITH o AS ({CURRENT_ORDERS}), l AS ({CURRENT_ORDER_LINES})
SELECT o.order_id AS OrderID, any_value(o.customer_id) AS CustomerID, any_value(o.order_date) AS OrderDate,
  any_value(o.expected_delivery_date) AS ExpectedDeliveryDate, count(l.order_line_id) AS LineCount,
  count(l.picking_completed_when) AS PickedLineCount, CAST(sum(l.quantity) AS BIGINT) AS OrderedQuantity,
  CAST(sum(l.picked_quantity) AS BIGINT) AS PickedQuantity,
  CASE WHEN count(l.order_line_id) = count(l.picking_completed_when) THEN max(l.picking_completed_when) END
    AS PickingCompletedWhen
FROM o LEFT JOIN l ON l.order_id = o.order_id GROUP BY o.order_id"""

STOCK_ITEMS_BOUGHT_TOGETHER = """WITH held AS (
  SELECT DISTINCT order_id, stock_item_id FROM sales_order_lines
  WHERE order_id IN (SELECT order_id FROM sales_orders) AND stock_item_id IN (SELECT stock_item_id FROM stock_items)),
sold AS (SELECT stock_item_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.stock_item_id AS x, b.stock_item_id AS y, count(*) AS n
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.stock_item_id < b.stock_item_id GROUP BY 1, 2)
SELECT x AS StockItemID, y AS OtherStockItemID, pairs.n AS OrdersTogether,
  pairs.n * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS Lift
FROM pairs JOIN sold a ON a.stock_item_id = x JOIN sold b ON b.stock_item_id = y"""

# Query name → reference SQL. Queries whose result is an estimate (approximate
# counts and quantiles) or that name a catalog schema have no entry here; their
# tests check the stated error bounds instead.
MONTH_END_SALES_REPORTS = f"""WITH {FACT_INPUTS},
d AS ({DIM_DATE}),
days AS (SELECT {ORDER_FOLDER} AS day FROM sales_orders UNION ALL SELECT {LINE_FOLDER} FROM sales_order_lines),
r AS (SELECT last_day(CAST(m AS DATE)) AS ReportDate FROM (
  SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m
  FROM days))
SELECT r.ReportDate, d.Year AS SalesYear, d.Month AS SalesMonth,
  CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS SalesOrderQuantity,
  CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS SalesOrderUnitPrice,
  CAST(count(DISTINCT f.OrderID) AS BIGINT) AS SalesOrderTotal
FROM fact f JOIN d ON d.DateKey = f.OrderDateKey
JOIN r ON f.LineFolderDate <= r.ReportDate AND f.SalesOrderPathDate <= r.ReportDate
GROUP BY r.ReportDate, d.Year, d.Month"""

SALES_BY_PAYING_CUSTOMER = f"""WITH RECURSIVE {FACT_INPUTS},
step AS (
  SELECT a.customer_id AS id, coalesce(b.customer_id, a.customer_id) AS next
  FROM customer_accounts a LEFT JOIN customer_accounts b ON b.customer_id = a.bill_to_customer_id),
way AS (
  SELECT id AS start, id AS node FROM step
  UNION
  SELECT way.start, step.next FROM way JOIN step ON step.id = way.node),
-- A node lies in a cycle if the way from its successor leads back to it.
cycle AS (SELECT DISTINCT step.id FROM step JOIN way ON way.start = step.next AND way.node = step.id),
payer AS (SELECT way.start AS id, min(way.node) AS payer FROM way JOIN cycle ON cycle.id = way.node GROUP BY way.start),
sales AS (
  SELECT p.payer, CAST(sum(f.SalesOrderQuantity) AS BIGINT) AS q, CAST(sum(f.SalesOrderUnitPrice) AS {MONEY}) AS u,
    count(DISTINCT f.OrderID) AS n
  FROM fact f JOIN dc ON dc.CustomerKey = f.CustomerKey JOIN payer p ON p.id = dc.CustomerID GROUP BY p.payer)
SELECT a.customer_id, a.customer_name, p.n, s.q, s.u, CAST(coalesce(s.n, 0) AS BIGINT)
FROM (SELECT payer, count(*) AS n FROM payer GROUP BY payer) p
JOIN customer_accounts a ON a.customer_id = p.payer LEFT JOIN sales s ON s.payer = p.payer"""

REFERENCE_SQL = {
    "month_end_sales_reports": MONTH_END_SALES_REPORTS,
    "sales_by_paying_customer": SALES_BY_PAYING_CUSTOMER,
    "flatten_stock_items": FLATTEN_STOCK_ITEMS,
    "flatten_customers": FLATTEN_CUSTOMERS,
    "build_dim_customer": DIM_CUSTOMER,
    "build_dim_stock_item": DIM_STOCK_ITEM,
    "build_dim_supplier": DIM_SUPPLIER,
    "build_dim_date": DIM_DATE,
    "dimension_key_audit": DIMENSION_KEY_AUDIT,
    "orphan_reference_audit": ORPHAN_REFERENCE_AUDIT,
    "fact_initial_load": FACT_INITIAL_LOAD,
    "fact_manual_day_load": FACT_MANUAL_DAY_LOAD,
    "fact_daily_load": FACT_DAILY_LOAD,
    "fact_daily_load_scd2": FACT_DAILY_LOAD_SCD2,
    "fact_full_load_scd2": FACT_FULL_LOAD_SCD2,
    "fact_backfill_daily": FACT_BACKFILL_DAILY,
    "fact_sales_with_path_date": FACT_SALES_WITH_PATH_DATE,
    "fact_load_exceptions": FACT_LOAD_EXCEPTIONS,
    "daily_vs_initial_reconciliation": DAILY_VS_INITIAL_RECONCILIATION,
    "orders_without_lines": ORDERS_WITHOUT_LINES,
    "scd2_append_supplier_changes": SCD2_APPEND_SUPPLIER_CHANGES,
    "scd2_supplier_history": SCD2_SUPPLIER_HISTORY,
    "supplier_versions": SUPPLIER_VERSIONS,
    "supplier_history": SUPPLIER_HISTORY,
    "supplier_history_replay": SUPPLIER_HISTORY_REPLAY,
    "backdated_supplier_changes": BACKDATED_SUPPLIER_CHANGES,
    "scd_interval_anomalies": SCD_INTERVAL_ANOMALIES,
    "point_in_time_supplier_keys": POINT_IN_TIME_SUPPLIER_KEYS,
    "supplier_extract_summary": SUPPLIER_EXTRACT_SUMMARY,
    "orders_per_year": ORDERS_PER_YEAR,
    "lines_by_colour": LINES_BY_COLOUR,
    "lines_by_year_supplier_category": LINES_BY_YEAR_SUPPLIER_CATEGORY,
    "orders_on_date": ORDERS_ON_DATE,
    "orders_in_folder": ORDERS_IN_FOLDER,
    "lines_by_category_package": LINES_BY_CATEGORY_PACKAGE,
    "sales_by_month": SALES_BY_MONTH,
    "sales_by_territory": SALES_BY_TERRITORY,
    "sales_by_supplier": SALES_BY_SUPPLIER,
    "sales_by_historical_supplier_category": SALES_BY_HISTORICAL_SUPPLIER_CATEGORY,
    "source_entity_counts": SOURCE_ENTITY_COUNTS,
    "orders_with_path_date": ORDERS_WITH_PATH_DATE,
    "order_lines_with_path_date": ORDER_LINES_WITH_PATH_DATE,
    "supplier_feed_with_extract_date": SUPPLIER_FEED_WITH_EXTRACT_DATE,
    "state_provinces_typed": STATE_PROVINCES_TYPED,
    "countries_by_position": COUNTRIES_BY_POSITION,
    "order_date_profile": ORDER_DATE_PROFILE,
    "repeated_order_lines": REPEATED_ORDER_LINES,
    "late_arriving_orders": LATE_ARRIVING_ORDERS,
    "current_orders": CURRENT_ORDERS,
    "current_order_lines": CURRENT_ORDER_LINES,
    "warehouse_initial_build": WAREHOUSE_INITIAL_BUILD,
    "warehouse_daily_run": WAREHOUSE_DAILY_RUN,
    "warehouse_build_with_daily_loads": WAREHOUSE_BUILD_WITH_DAILY_LOADS,
    "restate_fact_supplier_keys": RESTATE_FACT_SUPPLIER_KEYS,
    "order_fulfilment_snapshot": ORDER_FULFILMENT_SNAPSHOT,
    "stock_items_bought_together": STOCK_ITEMS_BOUGHT_TOGETHER,
    "top_stock_items_per_year": TOP_STOCK_ITEMS_PER_YEAR,
    "sales_by_year_customer_category": SALES_BY_YEAR_CUSTOMER_CATEGORY,
}
