"""Declared schemas and staging settings of the 13 landed tables.

Landed tables are read with these schemas, never with inferred ones. Each
spec also names the Silver model the table feeds, its unique key, the text
dates that staging converts, and the personal-data tags of its columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

from silvertide.context import DELETED, SYNCED

LANDED_AUDIT = f"{SYNCED} timestamp, {DELETED} boolean"

# Silver schemas per source system.
SILVER_SCHEMAS = {"erp": "SILVER_ERP", "crm": "SILVER_CRM", "marketing": "SILVER_MARKETING"}

# Allowed personal-data classes for column tags.
PII_CLASSES = (
    "EMAIL", "PHONE", "FIRST_NAME", "LAST_NAME", "FULL_NAME", "DOB",
    "ADDRESS", "POSTCODE", "NATIONAL_ID", "FINANCIAL", "OTHER",
)


_SIMPLE_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "boolean": BooleanType(),
    "date": DateType(), "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
}


def _data_type(text: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[text]


def parse_columns(ddl: str) -> StructType:
    """StructType of a 'NAME type, ...' column list (no session needed)."""
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, _, dtype = part.strip().partition(" ")
        fields.append(StructField(name, _data_type(dtype.strip().lower()), True))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """One landed table and the Silver model built from it.

    name         landed table name (file ``<root>/<name>.parquet``)
    system       source system: 'erp', 'crm' or 'marketing'
    source_table table name in the source system
    model        Silver model name
    columns      declared business columns as DDL, in landed order
    keys         unique key of the model
    casts        text dates converted to TIMESTAMP_NTZ by staging
    status_col   column whose cancelled/returned values staging drops
    bounded_merge  only target rows synced within the lookback can match
    dev_window_col date column limited to a recent window outside prod
    pii          column -> personal-data class
    audit        landed audit columns (sync time, delete flag)
    description  table description written with the Silver table
    ties         versions of a key can differ though they landed at the same time
    """

    name: str
    system: str
    source_table: str
    model: str
    columns: str
    keys: tuple[str, ...]
    casts: tuple[str, ...] = ("LAST_MODIFIED_DATE",)
    status_col: str | None = None
    bounded_merge: bool = False
    dev_window_col: str | None = None
    pii: dict[str, str] = field(default_factory=dict)
    audit: str = LANDED_AUDIT
    description: str = ""
    partitioned: bool = False
    ties: bool = False

    @property
    def ddl(self) -> str:
        return f"{self.columns}, {self.audit}"

    @property
    def schema(self) -> StructType:
        return parse_columns(self.ddl)

    @property
    def business_columns(self) -> list[str]:
        return parse_columns(self.columns).fieldNames()

    @property
    def silver_schema(self) -> str:
        return SILVER_SCHEMAS[self.system]


ORDER_HEADERS = TableSpec(
    name="order_headers", system="erp", source_table="OE_ORDER_HEADERS_ALL",
    model="stg_erp__oe_order_headers_all",
    columns=(
        "ORDER_ID bigint, ORDER_NUMBER string, CUSTOMER_ID bigint, ORDER_DATE string, ORDER_STATUS string, "
        "PAYMENT_METHOD string, PAYMENT_STATUS string, SUBTOTAL_AMOUNT decimal(18,2), DISCOUNT_AMOUNT decimal(18,2), "
        "TAX_AMOUNT decimal(18,2), SHIPPING_AMOUNT decimal(18,2), TOTAL_AMOUNT decimal(18,2), CURRENCY_CODE string, "
        "SHIPPING_ADDRESS_ID bigint, BILLING_ADDRESS_ID bigint, PROMISED_DATE string, SHIPPED_DATE string, "
        "DELIVERED_DATE string, CANCELLATION_REASON string, ORDER_SOURCE string, ORG_ID bigint, CREATED_BY string, "
        "CREATED_DATE string, LAST_UPDATE_DATE string, LAST_MODIFIED_DATE string"
    ),
    keys=("ORDER_ID",),
    casts=("ORDER_DATE", "PROMISED_DATE", "SHIPPED_DATE", "DELIVERED_DATE", "CREATED_DATE", "LAST_UPDATE_DATE",
           "LAST_MODIFIED_DATE"),
    status_col="ORDER_STATUS", bounded_merge=True, dev_window_col="ORDER_DATE",
    description="Order headers: live, non-cancelled, latest version per order.",
    partitioned=True,
)

ORDER_LINES = TableSpec(
    name="order_lines", system="erp", source_table="OE_ORDER_LINES_ALL",
    model="stg_erp__oe_order_lines_all",
    columns=(
        "LINE_ID string, ORDER_ID bigint, LINE_NUMBER int, PRODUCT_ID bigint, SKU string, PRODUCT_NAME string, "
        "QUANTITY int, UNIT_PRICE decimal(18,2), DISCOUNT_PERCENT decimal(5,2), DISCOUNT_AMOUNT decimal(18,2), "
        "TAX_AMOUNT decimal(18,2), LINE_AMOUNT decimal(18,2), LINE_STATUS string, WAREHOUSE_ID bigint, "
        "PROMISED_DATE string, SHIPPED_DATE string, DELIVERED_DATE string, RETURN_REASON string, "
        "CREATED_DATE string, LAST_UPDATE_DATE string, LAST_MODIFIED_DATE string"
    ),
    keys=("LINE_ID",),
    casts=("PROMISED_DATE", "SHIPPED_DATE", "DELIVERED_DATE", "CREATED_DATE", "LAST_UPDATE_DATE",
           "LAST_MODIFIED_DATE"),
    bounded_merge=True,
    description="Order lines: live latest version per line.",
    partitioned=True,
)

PRODUCTS = TableSpec(
    name="products", system="erp", source_table="MTL_SYSTEM_ITEMS_B", model="stg_erp__mtl_system_items_b",
    columns=(
        "INVENTORY_ITEM_ID bigint, SKU string, ITEM_NAME string, DESCRIPTION string, CATEGORY_ID bigint, "
        "BRAND_ID bigint, UNIT_OF_MEASURE string, LIST_PRICE decimal(18,2), COST decimal(18,2), MRP decimal(18,2), "
        "STATUS string, LAST_MODIFIED_DATE string"
    ),
    keys=("INVENTORY_ITEM_ID",),
    description="Item master: live latest version per item.",
    ties=True,
)

CATEGORIES = TableSpec(
    name="categories", system="erp", source_table="CATEGORIES", model="stg_erp__categories",
    columns=(
        "CATEGORY_ID bigint, CATEGORY_NAME string, CATEGORY_CODE string, PARENT_CATEGORY_ID bigint, LEVEL int, "
        "DISPLAY_ORDER int, IS_ACTIVE boolean, LAST_MODIFIED_DATE string"
    ),
    keys=("CATEGORY_ID",),
    description="Product categories; parent links copied as landed.",
    ties=True,
)

BRANDS = TableSpec(
    name="brands", system="erp", source_table="BRANDS", model="stg_erp__brands",
    columns=(
        "BRAND_ID bigint, BRAND_NAME string, BRAND_CODE string, BRAND_TIER string, ORIGIN_COUNTRY string, "
        "IS_ACTIVE boolean, LAST_MODIFIED_DATE string"
    ),
    keys=("BRAND_ID",),
    description="Brands: live latest version per brand.",
)

CITY_TIERS = TableSpec(
    name="city_tiers", system="erp", source_table="CITY_TIER_MASTER", model="stg_erp__city_tier_master",
    columns=(
        "CITY string, STATE string, TIER int, REGION string, IS_METRO boolean, CREATED_DATE string, "
        "LAST_MODIFIED_DATE string"
    ),
    keys=("CITY", "STATE"),
    casts=("CREATED_DATE", "LAST_MODIFIED_DATE"),
    description="City tiers keyed on city and state, compared exactly.",
)

ADDRESSES = TableSpec(
    name="addresses", system="erp", source_table="ADDRESSES", model="snp_erp__addresses",
    columns=(
        "ADDRESS_ID bigint, CUSTOMER_ID bigint, ADDRESS_TYPE string, ADDRESS_NAME string, STREET_LINE_1 string, "
        "STREET_LINE_2 string, LANDMARK string, CITY string, STATE string, PINCODE string, COUNTRY string, "
        "PHONE string, IS_DEFAULT boolean, IS_ACTIVE boolean, LAST_MODIFIED_DATE timestamp_ntz"
    ),
    keys=("ADDRESS_ID",),
    pii={"STREET_LINE_1": "ADDRESS", "STREET_LINE_2": "ADDRESS", "LANDMARK": "ADDRESS", "PINCODE": "POSTCODE",
         "PHONE": "PHONE"},
    description="Address history (type 2) by address id.",
)

CUSTOMERS = TableSpec(
    name="customers", system="crm", source_table="CUSTOMERS", model="snp_crm__customers",
    columns=(
        "CUSTOMER_ID bigint, EMAIL string, PHONE string, FIRST_NAME string, LAST_NAME string, GENDER string, "
        "DATE_OF_BIRTH date, REGISTRATION_DATE timestamp_ntz, CUSTOMER_TYPE string, STATUS string, "
        "EMAIL_VERIFIED boolean, PHONE_VERIFIED boolean, MARKETING_OPT_IN boolean, PREFERRED_LANGUAGE string, "
        "CREATED_BY string, CREATED_DATE timestamp_ntz, LAST_UPDATE_DATE timestamp_ntz, "
        "LAST_MODIFIED_DATE timestamp_ntz"
    ),
    keys=("CUSTOMER_ID",),
    pii={"EMAIL": "EMAIL", "PHONE": "PHONE", "FIRST_NAME": "FIRST_NAME", "LAST_NAME": "LAST_NAME",
         "DATE_OF_BIRTH": "DOB"},
    description="Customer profile history (type 2) by customer id.",
)

REGISTRATION_SOURCES = TableSpec(
    name="registration_sources", system="crm", source_table="CUSTOMERREGISTRATIONSOURCE",
    model="stg_crm__customer_registration_source",
    columns=(
        "REGISTRATION_SOURCE_ID bigint, CUSTOMER_ID bigint, CHANNEL string, CAMPAIGN_ID bigint, UTM_SOURCE string, "
        "UTM_MEDIUM string, UTM_CAMPAIGN string, UTM_CONTENT string, REFERRER_URL string, LANDING_PAGE string, "
        "DEVICE_TYPE string, REGISTRATION_DATE string, CREATED_DATE string, LAST_MODIFIED_DATE string"
    ),
    keys=("REGISTRATION_SOURCE_ID",),
    casts=("REGISTRATION_DATE", "CREATED_DATE", "LAST_MODIFIED_DATE"),
    description="How each customer signed up.",
    partitioned=True,
)

INCIDENTS = TableSpec(
    name="incidents", system="crm", source_table="INCIDENTS", model="stg_crm__incidents",
    columns=(
        "INCIDENT_ID bigint, INCIDENT_NUMBER string, CUSTOMER_ID bigint, ORDER_ID bigint, SUBJECT string, "
        "DESCRIPTION string, CATEGORY string, SUB_CATEGORY string, PRIORITY string, STATUS string, CHANNEL string, "
        "ASSIGNED_TO string, FIRST_RESPONSE_DATE string, RESOLVED_DATE string, CLOSED_DATE string, "
        "LAST_MODIFIED_DATE string"
    ),
    keys=("INCIDENT_ID",),
    casts=("FIRST_RESPONSE_DATE", "RESOLVED_DATE", "CLOSED_DATE", "LAST_MODIFIED_DATE"),
    description="Support tickets: latest version per ticket.",
    partitioned=True,
)

INTERACTIONS = TableSpec(
    name="interactions", system="crm", source_table="INTERACTIONS", model="stg_crm__interactions",
    columns=(
        "INTERACTION_ID bigint, INCIDENT_ID bigint, CUSTOMER_ID bigint, CHANNEL string, DIRECTION string, "
        "INTERACTION_TYPE string, SUBJECT string, CONTENT_SUMMARY string, SENTIMENT string, AGENT_ID bigint, "
        "DURATION_SECONDS int, INTERACTION_DATE string, LAST_MODIFIED_DATE string"
    ),
    keys=("INTERACTION_ID",),
    casts=("INTERACTION_DATE", "LAST_MODIFIED_DATE"),
    bounded_merge=True,
    description="Customer touchpoints: latest version per interaction.",
    partitioned=True,
)

SURVEYS = TableSpec(
    name="surveys", system="crm", source_table="SURVEYS", model="stg_crm__surveys",
    columns=(
        "SURVEY_ID bigint, CUSTOMER_ID bigint, ORDER_ID bigint, INCIDENT_ID bigint, SURVEY_TYPE string, "
        "NPS_SCORE int, CSAT_SCORE int, NPS_CATEGORY string, FEEDBACK_TEXT string, FEEDBACK_CATEGORY string, "
        "RESPONSE_DATE string, SURVEY_SENT_DATE string, LAST_MODIFIED_DATE string"
    ),
    keys=("SURVEY_ID",),
    casts=("RESPONSE_DATE", "SURVEY_SENT_DATE", "LAST_MODIFIED_DATE"),
    description="Survey responses; scores kept as landed.",
    partitioned=True,
)

CAMPAIGNS = TableSpec(
    name="campaigns", system="marketing", source_table="MARKETING_CAMPAIGNS",
    model="stg_marketing__marketing_campaigns",
    columns=(
        "CAMPAIGN_ID bigint, CAMPAIGN_NAME string, CAMPAIGN_CODE string, CHANNEL string, SUB_CHANNEL string, "
        "START_DATE string, END_DATE string, TOTAL_SPEND decimal(18,2), CUSTOMERS_ACQUIRED int, STATUS string, "
        "LAST_MODIFIED_DATE string"
    ),
    keys=("CAMPAIGN_ID",),
    casts=("START_DATE", "END_DATE", "LAST_MODIFIED_DATE"),
    description="Marketing campaigns, built from daily full extracts.",
)

# Daily full extracts of the campaign table (no change feed).
EXTRACTED_AT = "_EXTRACTED_AT"
CAMPAIGN_EXTRACTS = TableSpec(
    name="campaign_extracts", system="marketing", source_table="MARKETING_CAMPAIGNS",
    model="stg_marketing__marketing_campaigns", columns=CAMPAIGNS.columns, keys=("CAMPAIGN_ID",),
    casts=CAMPAIGNS.casts, audit=f"{EXTRACTED_AT} timestamp",
    description="Daily full extracts of the campaign table.",
)

STAGING_SPECS = (
    ORDER_HEADERS, ORDER_LINES, PRODUCTS, CATEGORIES, BRANDS, CITY_TIERS,
    REGISTRATION_SOURCES, INCIDENTS, INTERACTIONS, SURVEYS, CAMPAIGNS,
)
HISTORY_SPECS = (CUSTOMERS, ADDRESSES)
LANDED_SPECS = (
    ORDER_HEADERS, ORDER_LINES, PRODUCTS, CATEGORIES, CITY_TIERS, ADDRESSES,
    CUSTOMERS, REGISTRATION_SOURCES, INCIDENTS, INTERACTIONS, SURVEYS, CAMPAIGN_EXTRACTS,
)
BY_NAME = {s.name: s for s in (*LANDED_SPECS, BRANDS, CAMPAIGNS)}


def spec(name: str) -> TableSpec:
    return BY_NAME[name.lower()]
