"""Key column names shared by most tables."""

DAY = "report_date"
RECEIVED_DATE = "received_date"
MONTH = "month_start"
PARTITION = "report_month"
L1 = "business_unit_l1"
L2 = "business_unit_l2"
CASE = "case_number"
FLAG = "analog_digital"
LOCATION = "location_id"
TAB = "tab_key"

DAY_UNIT_KEYS = (DAY, L1, L2)
CASE_DAY_KEYS = (DAY, L1, L2, CASE)

DAY_UNIT_TYPES = {DAY: "date", L1: "string", L2: "string"}
