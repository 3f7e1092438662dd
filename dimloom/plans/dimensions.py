"""Flattened source views and the keyed dimensions of the sales warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.schemas import struct
from dimloom.operators.history import with_validity
from dimloom.operators.keys import assign_keys
from dimloom.operators.lookups import code_lookup, lookup, unique_codes
from dimloom.sources.landing import Landing

# First start date of every member of the initial batch.
INITIAL_VALID_FROM = dt.date(2013, 1, 1)

CUSTOMER_SCHEMA = struct(
    "CustomerKey bigint, CustomerID bigint, CustomerName string, CustomerCategoryName string, "
    "BuyingGroupName string, DeliveryMethodName string, DeliveryCityName string, "
    "DeliveryStateProvinceName string, DeliverySalesTerritory string, DeliveryCountry string, "
    "DeliveryContinent string, DeliveryRegion string, DeliverySubregion string, ValidFromDate date")
STOCK_ITEM_SCHEMA = struct(
    "StockItemKey bigint, StockItemID bigint, StockItemName string, LeadTimeDays int, "
    "ColorName string, OuterPackageTypeName string, ValidFromDate date")
SUPPLIER_SCHEMA = struct(
    "SupplierKey bigint, SupplierID bigint, SupplierName string, SupplierCategoryName string, "
    "ValidFromDate date")
DATE_SCHEMA = struct(
    "DateKey int, Date date, Day smallint, WeekDay smallint, WeekDayName string, Month smallint, "
    "MonthName string, Quarter smallint, Year smallint")


def geography(landing: Landing) -> DataFrame:
    """City id → city, its province and that province's country (one row per city).

    A city whose province is unknown keeps its name with NULL province and
    country columns; a province without a country keeps its own columns.
    """
    cities = landing.cities.select("city_id", "city_name", "state_province_id")
    provinces = landing.state_provinces
    countries = landing.countries
    out = lookup(cities, provinces, "state_province_id", "state_province_id", {
        "state_province_code": "state_province_code", "state_province_name": "state_province_name",
        "sales_territory": "sales_territory", "country_id": "country_id"})
    out = lookup(out, countries, "country_id", "country_id", {
        "country_name": "country_name", "continent": "continent", "region": "region",
        "subregion": "subregion"})
    return out.drop("state_province_id", "country_id")


def _customer_codes(df: DataFrame, landing: Landing) -> DataFrame:
    codes = unique_codes(landing.reference_codes)
    df = code_lookup(df, codes, "customer_category", "customer_category_id", "CustomerCategoryName", True)
    df = code_lookup(df, codes, "buying_group", "buying_group_id", "BuyingGroupName", True)
    return code_lookup(df, codes, "delivery_method", "delivery_method_id", "DeliveryMethodName", True)


def flatten_customers(landing: Landing) -> DataFrame:
    """One wide row per customer: delivery geography, contact, category, group, method."""
    base = landing.customer_accounts
    df = lookup(base, geography(landing), "delivery_city_id", "city_id", {
        "city_name": "CityNameDelivery", "state_province_code": "StateProvinceCodeDelivery",
        "state_province_name": "StateProvinceNameDelivery", "sales_territory": "SalesTerritoryDelivery",
        "country_name": "CountryDelivery", "continent": "ContinentDelivery", "region": "RegionDelivery",
        "subregion": "SubregionDelivery"})
    df = lookup(df, landing.contact_people, "primary_contact_person_id", "person_id",
                {"full_name": "PrimaryContactPersonName"})
    df = _customer_codes(df, landing)
    return df.select(
        F.col("customer_id").alias("CustomerID"), F.col("customer_name").alias("CustomerName"),
        F.col("account_opened_date").alias("AccountOpenedDate"), F.col("credit_limit").alias("CreditLimit"),
        F.col("payment_days").alias("PaymentDays"), "CityNameDelivery", "StateProvinceCodeDelivery",
        "StateProvinceNameDelivery", "SalesTerritoryDelivery", "CountryDelivery", "ContinentDelivery",
        "RegionDelivery", "SubregionDelivery", "PrimaryContactPersonName", "CustomerCategoryName",
        "BuyingGroupName", "DeliveryMethodName")


def supplier_details(landing: Landing) -> DataFrame:
    """Supplier id → name, payment days and category name."""
    sup = landing.purchasing_suppliers.select("supplier_id", "supplier_name", "payment_days",
                                              "supplier_category_id")
    codes = unique_codes(landing.reference_codes)
    sup = code_lookup(sup, codes, "supplier_category", "supplier_category_id", "supplier_category_name",
                      True)
    return sup.drop("supplier_category_id")


def flatten_stock_items(landing: Landing) -> DataFrame:
    """One wide row per stock item: package names, colour, supplier and its category."""
    codes = unique_codes(landing.reference_codes)
    df = landing.stock_items
    df = code_lookup(df, codes, "package_type", "unit_package_id", "PackageTypeNameUnit", True)
    df = code_lookup(df, codes, "package_type", "outer_package_id", "PackageTypeNameOuter", True)
    df = code_lookup(df, codes, "color", "color_id", "ColorName", True)
    df = lookup(df, supplier_details(landing), "supplier_id", "supplier_id", {
        "supplier_name": "SupplierName", "payment_days": "SupplierPaymentDays",
        "supplier_category_name": "SupplierCategoryName"})
    return df.select(
        F.col("stock_item_id").alias("StockItemID"), F.col("stock_item_name").alias("StockItemName"),
        F.col("lead_time_days").alias("LeadTimeDays"), F.col("tax_rate").alias("TaxRate"),
        F.col("unit_price").alias("UnitPrice"), F.col("search_details").alias("SearchDetails"),
        "PackageTypeNameUnit", "PackageTypeNameOuter", "ColorName", "SupplierName",
        F.col("SupplierPaymentDays").alias("PaymentDays"), "SupplierCategoryName")


def customer_members(landing: Landing, valid_from: dt.date = INITIAL_VALID_FROM) -> DataFrame:
    """Customer dimension rows without keys: codes and resolved geography."""
    df = lookup(landing.customer_accounts, geography(landing), "delivery_city_id", "city_id", {
        "city_name": "DeliveryCityName", "state_province_name": "DeliveryStateProvinceName",
        "sales_territory": "DeliverySalesTerritory", "country_name": "DeliveryCountry",
        "continent": "DeliveryContinent", "region": "DeliveryRegion", "subregion": "DeliverySubregion"})
    df = _customer_codes(df, landing)
    return df.select(
        F.col("customer_id").alias("CustomerID"), F.col("customer_name").alias("CustomerName"),
        "CustomerCategoryName", "BuyingGroupName", "DeliveryMethodName", "DeliveryCityName",
        "DeliveryStateProvinceName", "DeliverySalesTerritory", "DeliveryCountry", "DeliveryContinent",
        "DeliveryRegion", "DeliverySubregion", F.lit(valid_from).alias("ValidFromDate"))


def stock_item_members(landing: Landing, valid_from: dt.date = INITIAL_VALID_FROM) -> DataFrame:
    """Stock item dimension rows without keys; the dimension carries no supplier."""
    codes = unique_codes(landing.reference_codes)
    df = code_lookup(landing.stock_items, codes, "color", "color_id", "ColorName", True)
    df = code_lookup(df, codes, "package_type", "outer_package_id", "OuterPackageTypeName", True)
    return df.select(
        F.col("stock_item_id").alias("StockItemID"), F.col("stock_item_name").alias("StockItemName"),
        F.col("lead_time_days").alias("LeadTimeDays"), "ColorName", "OuterPackageTypeName",
        F.lit(valid_from).alias("ValidFromDate"))


def supplier_members(landing: Landing, valid_from: dt.date = INITIAL_VALID_FROM) -> DataFrame:
    """Supplier dimension rows without keys, first batch."""
    codes = unique_codes(landing.reference_codes)
    df = code_lookup(landing.purchasing_suppliers, codes, "supplier_category", "supplier_category_id",
                     "SupplierCategoryName", True)
    return df.select(
        F.col("supplier_id").alias("SupplierID"), F.col("supplier_name").alias("SupplierName"),
        "SupplierCategoryName", F.lit(valid_from).alias("ValidFromDate"))


def keyed(members: DataFrame, key: str, business_key: str, schema: T.StructType) -> DataFrame:
    """Number members 1..N by business key (other columns only break ties)."""
    ties = [c for c in members.columns if c != business_key]
    out = assign_keys(members, [business_key, *ties], key)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def member_versions(dimension: DataFrame, name: str) -> DataFrame:
    """All versions of a dimension's members with their validity, in columns that all dimensions share."""
    key, member = dimension.columns[:2]
    return with_validity(dimension, member, key).select(
        F.lit(name).alias("DimensionName"), F.col(key).alias("MemberKey"), F.col(member).alias("MemberID"),
        "ValidFromDate", "ValidToDate", "ActiveMember")


def build_date(calendar: DataFrame) -> DataFrame:
    """Type the supplied text calendar. Bad text fails (ANSI casts); no rows change."""
    c = F.col
    return calendar.select(
        c("date_key").cast("int").alias("DateKey"),
        F.to_date(c("calendar_date"), "yyyy-MM-dd").alias("Date"),
        c("day_of_month").cast("smallint").alias("Day"),
        c("week_day").cast("smallint").alias("WeekDay"),
        c("week_day_name").alias("WeekDayName"),
        c("month_number").cast("smallint").alias("Month"),
        c("month_name").alias("MonthName"),
        c("quarter").cast("smallint").alias("Quarter"),
        c("calendar_year").cast("smallint").alias("Year"))
