"""Rule sets used by the cleaning, classification and coding operators.

Every operator takes these as parameters; the values below are the defaults.
They are plain literals, so Catalyst folds them into the plan.
"""

from __future__ import annotations

# Country prefix of every location code, and the code given to a line whose
# district is not in the hierarchy.
COUNTRY = "UG"
UNMATCHED_CODE = "UG.UNK.UNK"

# The four levels of the place tree, top-down, with the letter that each level
# adds to a hierarchical code such as D01S02P01V03.
LEVELS = ("district", "subcounty", "parish", "village")
LEVEL_LETTERS = {"district": "D", "subcounty": "S", "parish": "P", "village": "V"}
LEVEL_ID_PREFIX = {"district": "d-", "subcounty": "s-", "parish": "p-", "village": "v-"}

LEVEL_PLURALS = {"district": "districts", "subcounty": "subcounties", "parish": "parishes", "village": "villages"}

# Text values that mean "no value" in delivered files.
MISSING_TOKENS = ("nan", "NaN", "Nan", "None")

# Fields of delivered CSV files that mean "no value", besides empty ones.
CSV_MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
)

# The valid coordinate box of the country (degrees, bounds inclusive).
LAT_MIN, LAT_MAX = -1.5, 4.0
LON_MIN, LON_MAX = 29.5, 35.0

# Staff count answers of the health survey that are coerced to whole numbers.
STAFF_COLUMNS = (
    "laboratory_assistants",
    "laboratory_technicians",
    "medical_officers",
    "nursing_assistants",
    "clinical_officers",
    "enrolled_midwives",
    "nursing_officers",
    "vhtschws",
    "comprehensive_enrolled_nurse",
    "enrolled_nurses",
    "health_information_assistants",
)

# Keywords of each thematic area, in priority order (ties go to the earlier theme).
THEMES = (
    ("health", ("health", "medical", "clinic", "hospital", "hc", "facility", "centre", "center")),
    ("education", ("school", "education", "learning", "university", "college")),
    ("water", ("water", "borehole", "well", "source", "supply")),
    ("demographics", ("population", "census", "demographic", "people")),
    ("economic", ("market", "business", "economic", "income", "trade")),
    ("infrastructure", ("infrastructure", "road", "bridge", "building")),
)

# File-name words that point to facility-level or to aggregated data.
FACILITY_INDICATORS = ("facility", "health", "school", "clinic", "hospital", "centre", "center")
AGGREGATED_INDICATORS = ("population", "demographic", "economic", "summary", "total", "count")
# Header words that add to the facility score (+3) and the aggregated score (+2).
FACILITY_HEADER_WORDS = ("facility", "clinic", "hospital", "centre")
COORDINATE_HEADER_WORDS = ("lat", "geo")
AGGREGATE_HEADER_WORDS = ("total", "sum", "count")

# Header words that pick a column for each role (case-insensitive substring match).
ROLE_HEADER_WORDS = {
    "district": ("district",),
    "subcounty": ("subcounty", "sub county", "town council"),
    "parish": ("parish", "ward"),
    "village": ("village", "cell"),
    "facility_name": ("name", "health facility"),
    "latitude": ("lat",),
    "longitude": ("lon", "lng"),
}

# Header words of text columns that name a facility or its officer in charge,
# and the columns never chosen by them.
FACILITY_NAME_HEADER_WORDS = ("name", "facility", "clinic", "hospital", "centre", "center")
OFFICER_HEADER_WORDS = ("oic", "officer", "in_charge")
NAME_CLEANING_EXCLUDED = ("district", "subcounty", "parish", "village", "facility_level")

# Subcounty spellings of "town council" that become " Town Council", in order.
TOWN_COUNCIL_FORMS = (
    (" TC", " Town Council"),
    (" tc", " Town Council"),
    (" Tc", " Town Council"),
    ("TC ", "Town Council "),
    ("tc ", "Town Council "),
    ("Tc ", "Town Council "),
)
# Subcounty qualifiers of which at most one is cut from the end or the start.
SUBCOUNTY_QUALIFIERS = (" Subcounty", " subcounty", " Sub County", " sub county", " SC", " sc", "SC ", "sc ")
# Parish qualifiers cut from the end.
PARISH_QUALIFIERS = (" Parish", " parish")

# Level words deleted everywhere from school survey places, in order.
SURVEY_PLACE_QUALIFIERS = {
    "subcounty": (
        " Subcounty", " subcounty", " Sub County", " sub county",
        " TC", " tc", "TC ", "tc ", "Tc",
        " SC", " sc", "SC ", "sc ", "Sc",
        "Subcounty ", "subcounty ", "Sub County ", "sub county ",
        "TC", "tc", "SC", "sc",
    ),
    "parish": (" Parish", " parish", "Parish ", "parish ", "Parish", "parish"),
    "village": (" Village", " village", "Village ", "village ", "Village", "village"),
    "district": (),
}

# Whole-word, case-insensitive school-name expansions, applied in this order.
SCHOOL_NAME_RULES = (
    ("P/S", "Primary School"),
    ("PS", "Primary School"),
    ("SCH", "School"),
    ("CU", "Church of Uganda"),
    ("C/U", "Church of Uganda"),
    ("RC", "Roman Catholic"),
    ("R/C", "Roman Catholic"),
    ("NPS", "Nursery and Primary School"),
    ("N/PS", "Nursery and Primary School"),
    ("NURSERY", "Nursery"),
)

# Facility-name normalisation before key building: deleted characters, dash
# forms that become '-', and case-sensitive abbreviation expansions in order.
NAME_DELETED_CHARS = "'‘’\"“”`´.,;()[]{}"
NAME_DASHES = "—–−"
NAME_EXPANSIONS = (
    ("Sch ", "School "),
    ("Prim ", "Primary "),
    ("Sec ", "Secondary "),
    ("Jr ", "Junior "),
    ("Sr ", "Senior "),
)

# Spelling families folded by the place-variant resolver, in order.
PLACE_VARIANT_FAMILIES = (
    ("towncouncil", ("town council", "tc", "town_council")),
    ("subcounty", ("sub county", "sub_county", "sub-county")),
    ("health centre", ("health center", "hc", "health_centre")),
)

# Place-type words for abbreviation codes: detection order and the letter added.
LOCATION_TYPE_WORDS = (
    ("town_council", ("TOWN COUNCIL",)),
    ("subcounty", ("SUBCOUNTY", "SUB COUNTY")),
    ("ward", ("WARD",)),
    ("parish", ("PARISH",)),
    ("village", ("VILLAGE", "CELL")),
)
LOCATION_TYPE_SUFFIX = {"town_council": "T", "subcounty": "S", "ward": "W"}
ABBREVIATION_STOP_WORDS = ("TOWN", "COUNCIL", "SUBCOUNTY", "SUB", "COUNTY", "WARD", "PARISH", "VILLAGE", "CELL")

# Header fallback rule: prefixes and suffixes removed once each, then word
# abbreviations replaced everywhere (case-sensitive).
FALLBACK_PREFIXES = ("Number of ", "Total number of ", "Does the ", "Is there ", "What is the ", "Where is the ")
FALLBACK_SUFFIXES = (" (Yes/No)", " available", " present")
FALLBACK_ABBREVIATIONS = (
    ("Number", "num"),
    ("Percentage", "pct"),
    ("Available", "avail"),
    ("Functional", "func"),
    ("Infrastructure", "infra"),
    ("Facility", "facility"),
    ("Services", "services"),
)

# Header rename maps: global, by file-name pattern, by data type and by theme.
GLOBAL_HEADER_MAP = {
    "District": "district",
    "Subcounty/Towncouncil": "subcounty",
    "Parish Name/ Ward": "parish",
    "Village name/ cell": "village",
    "_Geo points_latitude": "latitude",
    "_Geo points_longitude": "longitude",
    "_Geo points_altitude": "altitude",
    "_Geo points_precision": "precision",
    "Geo points": "coordinates",
}

FILE_PATTERN_HEADER_MAPS = {
    "*health_facilities*": {
        "Name of the health facility/Clinic": "facility_name",
        "Healthy center level": "facility_level",
        "Facility Ownership": "ownership",
        "Officer In Charge": "officer_in_charge",
        "OIC's Phone Number": "oic_phone",
        "OIC Email": "oic_email",
        "Services Provided at the Facility": "services_provided",
        "Immunization Services": "has_immunization",
        " Immunization Services": "has_immunization",
        "Maternal and Child Health Services": "has_maternal_health",
        "HIV/AIDS and TB Care": "has_hiv_tb_care",
        "Basic Diagnostic Services": "has_diagnostics",
        "Counselling": "has_counselling",
        "Health Education": "has_health_education",
        " Health Education": "has_health_education",
        "Family Planning Services": "has_family_planning",
        " Family Planning Services": "has_family_planning",
        "Advanced Surgical Procedures": "has_surgery",
        "Outpatient Services e.g Treatment for common illnesses, minor injuries, and general health issues": "has_outpatient",
        "Monthly report forms (HMIS 097 VHT/ICCM report)": "has_hmis_forms",
        " Monthly report forms (HMIS 097 VHT/ICCM report)": "has_hmis_forms",
        "Sick Patient Register for CHWs": "has_patient_register",
        "Patient referral forms for CHWs": "has_referral_forms",
        "Functional backup power": "has_backup_power",
        "Laboratory": "has_laboratory",
        "Treatment room": "has_treatment_room",
        "Consulting room": "has_consulting_room",
        " Consulting room": "has_consulting_room",
        "Staff accommodation": "has_staff_accommodation",
        " Staff accommodation": "has_staff_accommodation",
        "Reception": "has_reception",
        "Waste disposal incinerator": "has_waste_disposal",
        "Gate": "has_gate",
        " Gate": "has_gate",
        "Delivery room": "has_delivery_room",
        "Inpatient ward": "has_inpatient_ward",
        "Laboratory assistant": "staff_lab_assistant",
        "Laboratory technician": "staff_lab_technician",
        " Laboratory technician": "staff_lab_technician",
        "Medical officers": "staff_medical_officers",
        " Medical officers": "staff_medical_officers",
        "Nursing assistants": "staff_nursing_assistants",
        "Clinical officer": "staff_clinical_officer",
        "Enrolled midwives": "staff_midwives",
        "Nursing officers": "staff_nursing_officers",
        "VHTs/CHWs": "staff_vht_chw",
        "Comprehensive enrolled nurse": "staff_comprehensive_nurse",
        "Enrolled nurses": "staff_enrolled_nurses",
        " Enrolled nurses": "staff_enrolled_nurses",
        "Health information Assistants": "staff_health_info",
        "Does the health facility have stocks of the following supplies and logistics for iCCM?": "has_iccm_supplies",
        "Digital respiratory timers for diagnosis of pneum": "has_respiratory_timers",
        "Oral rehydration salts (ORS) sachets for management of diarrhoea": "has_ors_sachets",
        " Oral rehydration salts (ORS) sachets for management of diarrhoea": "has_ors_sachets",
        "Zinc tablets for treating diarrhoea": "has_zinc_tablets",
        " Zinc tablets for treating diarrhoea": "has_zinc_tablets",
        "Rapid diagnostic test (RDT) kits for malaria": "has_rdt_kits",
        " Rapid diagnostic test (RDT) kits for malaria": "has_rdt_kits",
        "ACT tablets for treatment of malaria": "has_act_tablets",
        "Amoxicillin tablets for treatment of pneumonia": "has_amoxicillin",
        "Amoxicillin tablets for treatment of pneumonia ": "has_amoxicillin",
        "Digital clinical thermometers for measuring fever": "has_thermometers",
        " Digital clinical thermometers for measuring fever": "has_thermometers",
        "Where is the main water supply for the facility located?": "water_location",
        "What is the main water supply for the facility?": "water_source",
        "What type of toilets/latrines are at the facility for outpatients?": "toilet_type",
        "Is there at least one usable improved toilet designated for women and girls, which provides facilities to manage menstrual hygiene needs?": "has_female_toilet",
        "Is there at least one usable improved toilet that meets the needs of people with reduced mobility?": "has_accessible_toilet",
        "Is there at least one usable improved toilet designated for staff?": "has_staff_toilet",
        "Do toilets/latrines have handwashing facilities?": "has_handwashing",
        "Health facility photo": "facility_photo",
    },
    "*school*": {
        "Name of the school": "school_name",
        "School level": "school_level",
        "School ownership": "ownership",
        "Head teacher": "head_teacher",
        "Number of students": "student_count",
        "Number of teachers": "teacher_count",
    },
    "*water*": {
        "Water point name": "water_point_name",
        "Water source type": "source_type",
        "Functional status": "functional_status",
        "Year constructed": "year_constructed",
    },
}

DATA_TYPE_HEADER_MAPS = {
    "facility": {
        "Name": "facility_name",
        "Facility Name": "facility_name",
        "Type": "facility_type",
        "Level": "facility_level",
        "Status": "status",
        "Contact": "contact",
        "Phone": "phone",
        "Email": "email",
    },
    "aggregated": {
        "Total": "total",
        "Count": "count",
        "Population": "population",
        "Percentage": "percentage",
    },
}

THEME_HEADER_MAPS = {
    "health": {
        "Health facility": "facility_name",
        "HC": "facility_level",
        "Health Centre": "facility_level",
        "Medical officer": "medical_officer",
    },
    "education": {
        "School": "school_name",
        "Primary": "primary_level",
        "Secondary": "secondary_level",
        "Students": "student_count",
        "Teachers": "teacher_count",
    },
    "water": {
        "Borehole": "borehole",
        "Well": "well",
        "Spring": "spring",
        "Pump": "pump",
    },
}
