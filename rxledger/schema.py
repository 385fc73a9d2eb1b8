"""Column layout of the purchase-line tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(28, 2)

# The 34 business columns of an invoice line, in export order.
BUSINESS_COLUMNS = [
    "invoice_no", "invoice_date", "supplier_name", "supplier_dl_no", "supplier_gst_no",
    "buyer_name", "buyer_dl_no", "buyer_gst_no", "product_name", "manufacturer_name",
    "hsn_code", "drug_schedule", "batch_no", "mfg_date", "expiry_date", "pack_size",
    "qty_packs", "free_qty", "mrp_per_pack", "purchase_rate", "discount_pct",
    "taxable_amount", "gst_pct", "cgst_pct", "cgst_amt", "sgst_pct", "sgst_amt",
    "igst_pct", "igst_amt", "total_invoice_amt", "po_no", "cold_chain",
    "narcotic_schedule", "remarks",
]

# Feed bookkeeping columns that precede the business columns.
FEED_COLUMNS = ["line_id", "src_file", "loaded_at"]

LINE_COLUMNS = FEED_COLUMNS + BUSINESS_COLUMNS

RAW_TYPES = {
    "line_id": T.LongType(),
    "src_file": T.StringType(),
    "loaded_at": T.TimestampType(),
    "qty_packs": T.LongType(),
    "free_qty": T.LongType(),
    "mrp_per_pack": MONEY,
    "purchase_rate": MONEY,
    "discount_pct": PERCENT,
    "taxable_amount": MONEY,
    "gst_pct": PERCENT,
    "cgst_pct": PERCENT,
    "cgst_amt": MONEY,
    "sgst_pct": PERCENT,
    "sgst_amt": MONEY,
    "igst_pct": PERCENT,
    "igst_amt": MONEY,
    "total_invoice_amt": MONEY,
}

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(c, RAW_TYPES.get(c, T.StringType()), True) for c in LINE_COLUMNS]
)

DATE_COLUMNS = ["invoice_date", "mfg_date", "expiry_date"]
TEXT_COLUMNS = [c for c in LINE_COLUMNS if isinstance(RAW_TYPES.get(c, T.StringType()), T.StringType)
                and c not in DATE_COLUMNS and c != "src_file"]

CLEAN_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c in DATE_COLUMNS else RAW_TYPES.get(c, T.StringType()), True)
     for c in LINE_COLUMNS]
)

# Columns of the expiry reports.
EXPIRY_COLUMNS = ["product_name", "manufacturer_name", "batch_no", "expiry_date",
                  "qty_packs", "buyer_name", "invoice_no", "line_id"]

# Columns of the cold-chain and narcotic listings.
HANDLING_COLUMNS = ["line_id", "invoice_no", "invoice_date", "product_name", "manufacturer_name",
                    "drug_schedule", "batch_no", "expiry_date", "qty_packs", "supplier_name",
                    "buyer_name", "cold_chain", "narcotic_schedule"]

AMOUNT_COLUMNS = ["taxable_amount", "cgst_amt", "sgst_amt", "igst_amt", "total_invoice_amt"]
