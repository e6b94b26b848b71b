"""Column lists and constants of the MLS extracts and the stages built on them."""

# Tokens read as missing when scanning extract text (the usual CSV missing-value tokens).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Columns of a sold extract, in scan order (source_file is added by the scan).
SOLD_COLUMNS = [
    "ListingKey", "PropertyType", "PropertySubType", "CountyOrParish", "City",
    "StateOrProvince", "PostalCode", "MLSAreaMajor", "CloseDate", "PurchaseContractDate",
    "ListingContractDate", "ContractStatusChangeDate", "ClosePrice", "ListPrice",
    "OriginalListPrice", "LivingArea", "LotSizeAcres", "BedroomsTotal",
    "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "Latitude", "Longitude",
    "ListOfficeName", "BuyerOfficeName", "CoListOfficeName", "ListAgentFullName",
    "ListAgentEmail", "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName",
    "ElementarySchool", "HighSchoolDistrict", "OriginatingSystemName", "PublicRemarks",
    "BuyerAgencyCompensationType", "BuyerAgencyCompensation", "lonfilled", "latfilled",
]

# Columns of a listing extract, in scan order.
LISTING_COLUMNS = [
    "ListingKey", "PropertyType", "PropertySubType", "MlsStatus", "CountyOrParish", "City",
    "PostalCode", "ListingContractDate", "ListPrice", "OriginalListPrice", "LivingArea",
    "BedroomsTotal", "BathroomsTotalInteger", "YearBuilt", "Latitude", "Longitude",
    "ListOfficeName", "ListAgentFullName", "PublicRemarks",
]

# Marker columns present only in the coordinate-filled reissue of a sold month.
FILL_MARKER_COLUMNS = ["lonfilled", "latfilled"]

# The four contract dates.
DATE_COLUMNS = ["CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate"]

# Agent, office, school, system and compensation metadata removed by cleaning, in this order.
METADATA_COLUMNS = [
    "BuyerAgentAOR", "ListAgentAOR", "ListAgentEmail", "ListAgentFirstName",
    "ListAgentLastName", "ListAgentFullName", "CoListAgentFirstName", "CoListAgentLastName",
    "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName", "CoBuyerAgentFirstName",
    "ListOfficeName", "BuyerOfficeName", "CoListOfficeName", "BuyerOfficeAOR",
    "ElementarySchool", "ElementarySchoolDistrict", "MiddleOrJuniorSchool",
    "MiddleOrJuniorSchoolDistrict", "HighSchool", "HighSchoolDistrict",
    "OriginatingSystemName", "OriginatingSystemSubName", "BuyerAgencyCompensationType",
    "BuyerAgencyCompensation",
]

# Numeric fields profiled by the distribution report.
PROFILED_NUMERIC = [
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
    "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
]

# Fields the missing-value advice never recommends dropping.
CORE_FIELDS = PROFILED_NUMERIC + [
    "CloseDate", "ListingContractDate", "CountyOrParish", "City", "PropertyType",
]

# Numbers typed by cleaning.
CLEAN_NUMERIC = [
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
    "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "Latitude",
    "Longitude", "rate_30yr_fixed",
]

# Numbers typed by the feature step.
FEATURE_NUMERIC = [
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket",
    "Latitude", "Longitude",
]

# Categories whose missing values cleaning replaces with "Unknown".
FILL_UNKNOWN_COLUMNS = ["CountyOrParish", "City", "PropertySubType", "StateOrProvince", "PostalCode"]

# Fields screened for interquartile-range outliers.
IQR_FIELDS = ["ClosePrice", "LivingArea", "DaysOnMarket"]

# Derived sale metrics.
METRIC_COLUMNS = [
    "price_ratio", "close_to_original_list_ratio", "price_per_sqft", "days_on_market",
    "YrMo", "listing_to_contract_days", "contract_to_close_days",
]

# Segment key sets of the market summaries.
SEGMENT_KEYS = {
    "county": ["CountyOrParish"],
    "property": ["PropertyType", "PropertySubType"],
    "area": ["CountyOrParish", "MLSAreaMajor"],
    "list_office": ["ListOfficeName"],
    "buyer_office": ["BuyerOfficeName"],
    "office_pair": ["ListOfficeName", "BuyerOfficeName"],
    "district": ["UnifiedSchoolDistrict"],
}
