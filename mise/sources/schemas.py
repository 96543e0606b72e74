"""Declared schemas of the raw exports.

Exports are read with these schemas instead of inference: inference costs an
extra pass over the files and drifts when a file happens to hold only nulls in
a column.  Timestamps are naive local restaurant time (``timestamp_ntz``),
money is ``decimal(18,2)`` and ids are 64-bit.
"""

from __future__ import annotations

RAW_SCHEMAS: dict[str, str] = {
    "locations": (
        "location_id bigint, location_name string, source_system string, city string, seats int, "
        "open_hours_per_day int, opened_on date, timezone string"
    ),
    "menu_products": (
        "product_id bigint, location_id bigint, name string, kitchen_name string, plu string, category string, "
        "sales_category string, price decimal(18,2), delivery_price decimal(18,2), cost decimal(18,2), "
        "tax_rate double, visible boolean"
    ),
    "receipts": (
        "receipt_id bigint, location_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, "
        "server_name string, floor_name string, table_name string, order_type string, covers int, "
        "gross_total decimal(18,2), discount_total decimal(18,2), net_total decimal(18,2), "
        "tax_total decimal(18,2), tip decimal(18,2), auto_gratuity decimal(18,2), status string, "
        "customer_id bigint, loaded_at timestamp_ntz"
    ),
    "receipt_lines": (
        "line_id bigint, receipt_id bigint, line_no int, location_id bigint, created_at timestamp_ntz, "
        "server_name string, product_id bigint, item_name string, category string, quantity int, "
        "unit_price decimal(18,2), gross decimal(18,2), discount_name string, discount decimal(18,2), "
        "net decimal(18,2), modifiers string, modifier_amount decimal(18,2), is_void string, "
        "is_return string, notes string, loaded_at timestamp_ntz"
    ),
    "tenders": (
        "payment_id bigint, receipt_id bigint, location_id bigint, paid_at timestamp_ntz, payment_name string, "
        "payment_type string, amount decimal(18,2), tip decimal(18,2), tip_owner string, "
        "register_name string, payment_status string"
    ),
    "shifts": (
        "shift_id bigint, location_id bigint, employee_name string, job_title string, staff_group string, "
        "shift_date date, clock_in timestamp_ntz, clock_out timestamp_ntz, hours_worked string, "
        "overtime_hours double, hourly_rate decimal(18,2), labor_cost decimal(18,2), "
        "cash_tips decimal(18,2), pooled_tips decimal(18,2), notes string"
    ),
    "delivery_orders": (
        "order_id bigint, location_id bigint, platform string, ordered_at timestamp_ntz, order_status string, "
        "dining_mode string, gross decimal(18,2), tax decimal(18,2), tip decimal(18,2), "
        "commission decimal(18,2), commission_rate double, marketing_fee decimal(18,2), "
        "promo_restaurant decimal(18,2), service_fee decimal(18,2), adjustments decimal(18,2), "
        "net_payout decimal(18,2), item_count int, customer_type string, prep_minutes double, "
        "delivery_minutes double, rating double"
    ),
    "reservation_versions": (
        "reservation_id bigint, location_id bigint, updated_at timestamp_ntz, reserved_for timestamp_ntz, "
        "party_size int, service string, source string, status string, booked_at timestamp_ntz, "
        "lead_days int, guest_email string, special_request string, seated_at timestamp_ntz, "
        "departed_at timestamp_ntz, turn_minutes int, wait_minutes int, server_name string"
    ),
    "guests": (
        "customer_id bigint, location_id bigint, first_name string, last_name string, email string, "
        "phone string, created_date date, total_visits int, total_spend decimal(18,2), last_visit date, "
        "loyalty_points int, groups string, notes string"
    ),
    "review_scrapes": (
        "scrape_id bigint, location_id bigint, restaurant_name string, is_competitor boolean, platform string, "
        "scraped_at timestamp_ntz, success boolean, error string, "
        "reviews struct<names: array<string>, dates: array<string>, overall_ratings: array<double>, "
        "food_ratings: array<double>, service_ratings: array<double>, ambience_ratings: array<double>, "
        "review_texts: array<string>>, "
        "metadata struct<source: string, url: string, pages_scraped: int>"
    ),
    "pos_exports": (
        "export_id bigint, location_id bigint, source_system string, export_name string, exported_at timestamp_ntz, "
        "content string"
    ),
    "annotator_responses": (
        "response_id bigint, run_id bigint, location_id bigint, batch_index int, start_index int, "
        "batch_size int, attempt int, responded_at timestamp_ntz, raw_response string"
    ),
}

# Columns every export must carry; a missing one is reported by the schema check.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "receipts": ("receipt_id", "location_id", "opened_at", "status", "gross_total", "discount_total",
                 "net_total", "tax_total", "loaded_at"),
    "receipt_lines": ("line_id", "receipt_id", "line_no", "location_id", "created_at", "item_name",
                      "unit_price", "gross", "discount", "net", "modifier_amount", "loaded_at"),
    "tenders": ("payment_id", "receipt_id", "location_id", "paid_at", "payment_name", "payment_type",
                "amount", "payment_status"),
    "shifts": ("shift_id", "location_id", "employee_name", "job_title", "shift_date", "clock_in",
               "hourly_rate"),
    "delivery_orders": ("order_id", "location_id", "platform", "ordered_at", "order_status", "dining_mode",
                        "gross", "tax", "commission", "adjustments", "net_payout", "item_count"),
    "reservation_versions": ("reservation_id", "location_id", "updated_at", "reserved_for", "service",
                             "status", "booked_at"),
    "guests": ("customer_id", "location_id", "created_date"),
}

# The key that identifies a row; rows sharing it are re-sent copies of one another.
COPY_KEYS: dict[str, str] = {
    "receipts": "receipt_id",
    "receipt_lines": "line_id",
    "tenders": "payment_id",
    "shifts": "shift_id",
    "delivery_orders": "order_id",
    "guests": "customer_id",
    "locations": "location_id",
    "menu_products": "product_id",
}

# The time by which a row belongs to a reporting period.
PERIOD_COLUMNS: dict[str, str] = {
    "receipts": "opened_at",
    "receipt_lines": "created_at",
    "tenders": "paid_at",
    "shifts": "shift_date",
    "delivery_orders": "ordered_at",
    "reservation_versions": "reserved_for",
}
