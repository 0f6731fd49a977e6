"""Declared schemas of the input tables and the column lists of the outputs.

Every input is read with its schema rather than an inferred one: money is
``decimal(19,2)``, order times are ``timestamp_ntz``, load times are UTC
``timestamp``, and the three delivery-folder parts are text so that an
unpadded folder such as ``7`` keeps its literal digits.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(19, 2)
_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "str": StringType(),
    "money": MONEY,
    "ts": TimestampNTZType(),
    "tstz": TimestampType(),
}


def _struct(spec: str) -> StructType:
    """Build a nullable StructType from ``"name:type name:type ..."``."""
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


FEED_MONEY = [
    "shipping_amount",
    "shipping_tax_amount",
    "shipping_discount_amount",
    "admin_discount_amount",
    "handling_amount",
    "handling_tax_amount",
    "subtotal_amount",
    "total_amount",
]

FOLDER_PARTS = ["partition_0", "partition_1", "partition_2"]

INPUT_SCHEMAS: dict[str, StructType] = {
    "order_feed": _struct(
        "order_number:long customer_id:long channel_order_number:str placed_ts:ts "
        "updated_ts:ts order_status:str cancel_reason:str order_substatus:str "
        "buyer_comments:str product_hash:str type:str parent_order_number:long "
        "order_currency:str shipping_address_id:long "
        + " ".join(f"{c}:money" for c in FEED_MONEY)
        + " order_initial_source:str order_final_source:str "
        "partition_0:str partition_1:str partition_2:str"
    ),
    "order_extended": _struct(
        "order_number:long retail_delivery_fee:money shipping_insurance_amount:money "
        "placed_ts:ts updated_ts:ts order_initial_source:str order_final_source:str "
        "partition_0:str partition_1:str partition_2:str"
    ),
    "order_items": _struct(
        "id:long order_number:long core_charge:money price:money tax_amount:money "
        "quantity:int product_id_stripped:str product_type:str brand:str "
        "rp_category:int category_name:str sub_category_name:str component_name:str "
        "car_year:int car_make:str car_model:str "
        "manufacturer_item_discount_amount:money retailer_item_discount_amount:money"
    ),
    "sellers": _struct("id:long name:str is_test_account:int"),
    "leads": _struct("order_number:long source_hash:str fulfillment_hash:str"),
    "channels": _struct(
        "hash:str customer_id:long product:str name:str domain:str install_url:str tier:str"
    ),
    "accounts": _struct(
        "cid:long account_name:str parentid:str parent_name:str country_code:str "
        "state:str loaded_at:tstz"
    ),
    "dealers": _struct(
        "cid:long oem_account_id:str oem_cid:long oem_account:str account_id:str "
        "account_name:str dealer_code:str dealer_name:str region:str area:str "
        "market:str loaded_at:tstz"
    ),
    "brands": _struct("account_id:str brand:str loaded_at:tstz"),
    "part_costs": _struct("part_number_stripped:str brand:str country:str cost:money"),
    "order_payments": _struct(
        "order_number:long payment_method:str "
        "manufacturer_shipping_discount_amount:money retailer_shipping_discount_amount:money"
    ),
    "shipping_addresses": _struct("id:long country_code:str state_code:str"),
}

INPUT_TABLES = list(INPUT_SCHEMAS)

# The canceled-orders table: 22 columns of the chosen feed snapshot, then the
# two fee columns of the chosen extended snapshot.
ORDER_COLUMNS = [
    "order_number",
    "customer_id",
    "channel_order_number",
    "placed_ts",
    "updated_ts",
    "order_status",
    "cancel_reason",
    "order_substatus",
    "buyer_comments",
    "product_hash",
    "type",
    "parent_order_number",
    "order_currency",
    "shipping_address_id",
    *FEED_MONEY,
]
# The same columns but the key, in the order that breaks ties between snapshots:
# what most jobs need comes first, free text last, so that a job can leave the
# tail unread and still pick the same snapshot.
TIE_COLUMNS = ["customer_id", "updated_ts", "product_hash", "placed_ts", "total_amount"]
OFTEN_READ = len(TIE_COLUMNS)
TIE_COLUMNS += [c for c in ORDER_COLUMNS[1:] if c not in [*TIE_COLUMNS, "buyer_comments"]] + ["buyer_comments"]

FEE_COLUMNS = ["retail_delivery_fee", "shipping_insurance_amount"]
CANCELED_ORDER_COLUMNS = ORDER_COLUMNS + FEE_COLUMNS
CANCELED_ORDER_MONEY = FEED_MONEY + FEE_COLUMNS

_FIELDS = {f.name: f for f in INPUT_SCHEMAS["order_extended"].fields}
_FIELDS.update({f.name: f for f in INPUT_SCHEMAS["order_feed"].fields})
CANCELED_ORDERS_SCHEMA = StructType([_FIELDS[name] for name in CANCELED_ORDER_COLUMNS])

# Report column name -> fact column name, in fact-table order.  The report
# keeps its own, longer names (including the historical misspelling
# ``saler_order_item_rp_product_type``); the fact renames them.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("sales_order_updated_time_stamp", "updated_ts"),
    ("sales_order_status", "order_status"),
    ("sales_order_cancel_reason", "cancel_reason"),
    ("sales_order_cancel_subreason", "order_substatus"),
    ("sales_order_cancel_note", "buyer_comments"),
    ("sales_order_placed_time_stamp", "placed_at"),
    ("sales_order_identifier", "order_id"),
    ("sales_order_type", "order_type"),
    ("sales_order_channel_order_identifier", "channel_order_id"),
    ("sales_order_parent_order_identifier", "parent_order_id"),
    ("sales_order_parent_account_identifier", "parent_company_id"),
    ("sales_order_parent_account_label", "parent_company_label"),
    ("sales_order_sales_channel_identifier", "channel_id"),
    ("sales_order_sales_channel_label", "channel_label"),
    ("sales_order_sales_channel_type", "channel_type"),
    ("sales_order_sales_channel_owner_identifier", "channel_owner_id"),
    ("sales_order_sales_channel_owner_label", "channel_owner_label"),
    ("sales_order_currency", "currency"),
    ("sales_order_subtotal_amount", "subtotal_amount"),
    ("sales_order_shipping_amount", "shipping_amount"),
    ("sales_order_shipping_discount_amount", "shipping_discount_amount"),
    ("sales_order_admin_discount_amount", "admin_discount_amount"),
    ("sales_order_manufacturer_shipping_discount_amount", "manufacturer_shipping_discount_amount"),
    ("sales_order_retailer_shipping_discount_amount", "retailer_shipping_discount_amount"),
    ("sales_order_shipping_tax_amount", "shipping_tax_amount"),
    ("sales_order_shipping_insurance", "shipping_insurance"),
    ("sales_order_handling_amount", "handling_amount"),
    ("sales_order_initial_successful_payment_method", "payment_method_type"),
    ("sales_order_total_amount", "total_amount"),
    ("sales_order_retail_delivery_fee", "retail_delivery_fee"),
    ("sales_order_handling_tax_amount", "handling_tax_amount"),
    ("sales_order_item_franchiser_account_identifier", "franchiser_id"),
    ("sales_order_item_franchiser_account_label", "franchiser_label"),
    ("sales_order_channel_tier", "franchiser_channel_tier"),
    ("sales_order_item_franchisee_id", "franchisee_id"),
    ("sales_order_item_franchisee_label", "franchisee_label"),
    ("sales_order_item_franchisee_name", "franchisee_dealer_name"),
    ("sales_order_item_franchisee_code", "franchisee_dealer_code"),
    ("sales_order_item_franchiser_geographic_level_1", "franchiser_sales_region_primary"),
    ("sales_order_item_franchiser_geographic_level_2", "franchiser_sales_region_secondary"),
    ("sales_order_item_franchiser_geographic_level_3", "franchiser_sales_region_tertiary"),
    ("sales_order_seller_identifier", "seller_id"),
    ("sales_order_seller_label", "seller_label"),
    ("sales_order_seller_country", "seller_country"),
    ("sales_order_seller_state_province", "seller_state_province"),
    ("sales_order_shipping_country", "shipping_country"),
    ("sales_order_shipping_state_province", "shipping_state_province"),
    ("sales_order_item_identifier", "item_id"),
    ("sales_order_item_part_number", "item_part_number"),
    ("sales_order_item_brand_label", "item_brand_label"),
    ("sales_order_item_core_charge_amount", "item_core_charge_amount"),
    ("sales_order_item_amount", "item_price"),
    ("sales_order_item_quantity", "item_quantity"),
    ("sales_order_item_manufacturer_item_discount_amount", "manufacturer_item_discount_amount"),
    ("sales_order_item_retailer_item_discount_amount", "retailer_item_discount_amount"),
    ("sales_order_item_sales_tax", "item_sales_tax_amount"),
    ("sales_order_item_est_dealer_net", "item_est_dealer_net"),
    ("saler_order_item_rp_product_type", "item_rp_product_type"),
    ("sales_order_item_part_category", "item_rp_category"),
    ("sales_order_item_part_subcategory", "item_rp_subcategory"),
    ("sales_order_item_part_type", "item_rp_type"),
    ("sales_order_item_vehicle_year_selected", "item_vehicle_year"),
    ("sales_order_item_vehicle_make_selected", "item_vehicle_make"),
    ("sales_order_item_vehicle_model_selected", "item_vehicle_model"),
]

# Report columns that the fact leaves out.
BRAND_OWNER_COLUMNS = [
    "sales_order_item_brand_owner_identifier",
    "sales_order_item_brand_owner_label",
]
