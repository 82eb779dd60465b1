"""Categorical values used in access logs and rosters, and the groupings used by detection rules.

Values are matched exactly: comparisons are sensitive to case and whitespace.
"""

DEPARTMENTS = ("Finance", "Engineering", "HR", "Sales", "Legal", "Operations", "IT")
EMPLOYMENT_STATUSES = ("Active", "On_Leave", "Terminating")
DEPARTING_STATUSES = ("On_Leave", "Terminating")

HIGHLY_CONFIDENTIAL = "Highly Confidential"
# Ordered from most to least sensitive.
SENSITIVITY_LEVELS = (HIGHLY_CONFIDENTIAL, "Confidential", "Internal", "Public")
SENSITIVE_LEVELS = (HIGHLY_CONFIDENTIAL, "Confidential")

# Actions that move data out of its source system.
TRANSFER_ACTIONS = ("DOWNLOAD", "COPY", "SHARE")

# High-risk locations are foreign or proxied; suspicious locations also include unknown origins.
HIGH_RISK_LOCATIONS = ("Foreign_IP", "Proxy")
SUSPICIOUS_LOCATIONS = ("Foreign_IP", "Proxy", "Unknown")

# Employee risk levels that require investigation.
CRITICAL = "Critical"
ELEVATED_LEVELS = (CRITICAL, "High")

# Minimum rule score for an event to be classified as high-risk.
HIGH_RISK_SCORE_THRESHOLD = 60

# The standard resource types at each sensitivity level.
RESOURCES_BY_CLASSIFICATION = {
    HIGHLY_CONFIDENTIAL: (
        "HR_Database",
        "Executive_Email",
        "Employee_Records",
        "Security_Config",
        "Merger_Document",
        "Salary_Data",
    ),
    "Confidential": (
        "Financial_Report",
        "Customer_Data",
        "Legal_Document",
        "Product_Roadmap",
        "IP_Document",
    ),
    "Internal": ("Source_Code", "Internal_Wiki", "Meeting_Notes"),
    "Public": ("General_File",),
}

# The resource types that each department does not normally need to access.
UNUSUAL_RESOURCES_BY_DEPARTMENT = {
    "Finance": ("HR_Database", "Employee_Records", "Salary_Data"),
    "Engineering": ("Financial_Report", "Merger_Document"),
    "Sales": ("HR_Database", "Security_Config", "Salary_Data"),
    "Operations": ("HR_Database", "Legal_Document", "Salary_Data"),
}
