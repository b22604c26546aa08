"""Names and types of the CRM export, and the column roles used by the win model."""

from __future__ import annotations

# Columns of the CRM export, in the export's own order (one per opportunity line item).
EXPORT_COLUMNS = [
    "item_id", "customer_id", "customer_type", "opportunity_id", "creation_date",
    "decision_date", "pipeline_group", "origin_country", "destination_country",
    "product_group", "active_pipeline_date", "customer_city", "customer_country",
    "global_industry", "local_industry", "hierarchy_top_node", "last_activity_date",
    "customer_segment", "sales_org", "lane_country", "lane_position_code", "lane_position",
    "first_shipment_date", "is_customer", "is_prospect", "competitor", "last_modified_date",
    "product", "item_status", "status_date", "status_reason", "tradelane", "item_type",
    "contract_start_date", "contract_end_date", "sales_stage", "expected_value", "shipments",
    "quantity", "activities", "days_preselling", "days_qualified", "days_selling",
    "days_quote", "days_contract", "days_order_received",
]

# Header names of the semicolon-separated export files, in the same order as EXPORT_COLUMNS.
# The six duration headers have two spaces before the stage name.
EXPORT_HEADERS = [
    "Item ID", "Customer ID", "Customer Type", "Opportunity ID", "Opportunity Creation Date",
    "Opportunity Customer Decision Date", "Pipeline Group", "Item Origin Country",
    "Item Destination Country", "Item Product Group 2", "Active Pipeline Date",
    "Customer Address City", "Customer Address Country", "Customer Global Industry",
    "Customer Local Industry", "Customer Hierarchy Top Node", "Customer Last Activity End Date",
    "Customer Segment", "EmpResp Customer Sales Org", "EmpResp Item Lane Country",
    "EmpResp Item Lane Position Code", "EmpResp Item Lane Position Descr",
    "Expected First Shipment Date", "Is Customer", "Is Prospect", "Item Competitor",
    "Item Last Modification Date", "Item Product", "Item Status", "Item Status Modification Date",
    "Item Status Reason", "Item Tradelane", "Item Type", "Opportunity Contract Start Date",
    "Opportunity Contract End Date", "Opportunity Sales Stage", "Item Expected Value",
    "Item Number of Shipments", "Item Quantity", "Number of Activities",
    "Duration Days  Preselling", "Duration Days  Qualified", "Duration Days  Selling",
    "Duration Days  Quote", "Duration Days  Contract", "Duration Days  Customer Order Received",
]

HEADER_TO_COLUMN = dict(zip(EXPORT_HEADERS, EXPORT_COLUMNS))

INT_COLUMNS = [
    "opportunity_id", "shipments", "activities", "days_preselling", "days_qualified",
    "days_selling", "days_quote", "days_contract", "days_order_received",
]
DOUBLE_COLUMNS = ["expected_value", "quantity"]
DATE_COLUMNS = ["creation_date", "decision_date", "status_date"]
DATE_FORMAT = "dd.MM.yyyy"

# Stage durations that count as 0 days when missing.
STAGE_DURATIONS = ["days_preselling", "days_qualified", "days_selling", "days_quote", "days_contract"]

# Columns removed by cleaning: unused, outcome-revealing, or replaced by derived keys.
CLEAN_DROPPED = [
    "pipeline_group", "active_pipeline_date", "creation_date", "decision_date", "status_date",
    "item_status", "status_reason", "sales_stage", "days_order_received",
]

# Those of them that no derived column is made from.
UNUSED_COLUMNS = ["pipeline_group", "active_pipeline_date", "status_reason", "sales_stage", "days_order_received"]

# Status values after collapsing.
WON, LOST, OPEN = "Won", "Lost", "In Progress"

# A sales segment: the grain of the value-weighted hit rate.
SEGMENT_KEYS = ["sales_org", "product", "lane_position", "local_industry"]
SEGMENT_VALUES = ["value_open", "value_lost", "value_won", "hit_rate"]

# Feature columns of the win model, in vector order: one-hot blocks first, then numbers.
CATEGORICAL_FEATURES = [
    "customer_id", "origin_country", "destination_country", "product_group", "customer_city",
    "customer_country", "global_industry", "local_industry", "hierarchy_top_node",
    "last_activity_date", "customer_segment", "sales_org", "lane_country", "lane_position_code",
    "lane_position", "first_shipment_date", "is_customer", "is_prospect", "competitor",
    "last_modified_date", "product", "tradelane", "item_type", "contract_start_date",
    "contract_end_date", "customer_type", "decision_month", "creation_month", "status_month",
]
NUMERIC_FEATURES = [
    "opportunity_id", "expected_value", "shipments", "quantity", "activities",
    "days_preselling", "days_qualified", "days_selling", "days_quote", "days_contract",
    "value_open", "value_lost", "value_won", "hit_rate",
]

UPDATE_COLUMNS = [
    "update_id", "item_id", "opportunity_id", "change_type", "item_status", "status_reason",
    "expected_value", "changed_at", "received_at",
]
# Fields of an item that a change event may overwrite.
UPDATABLE_FIELDS = ["item_status", "status_reason", "expected_value"]
