"""Names and declared schemas of the warehouse tables.

The source systems enforce no keys or constraints, so every column is nullable. Each layer lists
its tables in load order.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"
CUSTOMER_SOURCES = (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)

NEXT_CUSTOMERS = "crm_cust_next"
LATE_PRODUCTS = "crm_prd_late"
LATE_SALES = "crm_sales_late"
NIGHTLY_SALES = "crm_sales_nightly"
EXTRACT_LINES = "extract_lines"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
DIM_DATES = "dim_dates"
# Gold tables built from the sources. The date dimension is derived from the fact table.
STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)

LOAD_TIME_COLUMN = "dwh_create_date"
MAX_TEXT_LENGTH = 50


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def _add_load_time_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(LOAD_TIME_COLUMN, TIMESTAMP)])


# Schemas of the source extracts. CSV fields map to these columns by position.
BRONZE_SCHEMAS = {
    CUSTOMERS: build_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: build_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: build_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: build_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

_SILVER_SCHEMA_OVERRIDES = {
    PRODUCTS: build_schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: build_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
}

SILVER_SCHEMAS = {
    name: _add_load_time_field(schema)
    for name, schema in (BRONZE_SCHEMAS | _SILVER_SCHEMA_OVERRIDES).items()
}

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: build_schema(
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birth_date=DATE,
        country=TEXT,
        create_date=DATE,
    ),
    DIM_PRODUCTS: build_schema(
        product_key=TEXT,
        product_id=BIGINT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: build_schema(
        order_number=TEXT,
        product_key=TEXT,
        customer_id=BIGINT,
        order_date=DATE,
        ship_date=DATE,
        due_date=DATE,
        sales_amount=BIGINT,
        quantity=INT,
        price=BIGINT,
    ),
    DIM_DATES: build_schema(
        calendar_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        day_of_month=INT,
        iso_year=INT,
        iso_week=INT,
        iso_weekday=INT,
        is_weekend=BOOLEAN,
    ),
}

# Tables a snapshot folder can contain: raw tables, later deliveries and archived extract files.
SNAPSHOT_SCHEMAS = BRONZE_SCHEMAS | {
    NEXT_CUSTOMERS: BRONZE_SCHEMAS[CUSTOMERS],
    LATE_PRODUCTS: BRONZE_SCHEMAS[PRODUCTS],
    LATE_SALES: BRONZE_SCHEMAS[SALES],
    NIGHTLY_SALES: BRONZE_SCHEMAS[SALES],
    EXTRACT_LINES: build_schema(
        file_name=TEXT, line_no=BIGINT, target_table=TEXT, line_text=TEXT
    ),
}
