"""Shared CTEs and expressions used to build the reference SQL queries.

They favour readability over performance and share no code with the Spark operators that they
verify.
"""

ID_COLUMNS_SQL = (
    "dataelement, period, orgunit, categoryoptioncombo, attributeoptioncombo"
)
FLAT_FILE_COLUMNS = (*ID_COLUMNS_SQL.split(", "), "value")
HAS_IDS_SQL = " AND ".join(f"{name} IS NOT NULL" for name in ID_COLUMNS_SQL.split(", "))
NUMBER_PATTERN_SQL = r"'-?[0-9]{1,12}(\.[0-9]{1,4})?'"
QUARTER_PATTERN_SQL = "'[0-9]{4}Q[1-4]'"


def parse_iso_date_sql(expr: str) -> str:
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS DATE) END"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def get_field_sql(column_name: str) -> str:
    """Return SQL that reads a ``records`` field by column name; null if empty, NA or missing."""
    return f"nullif(nullif(fields[list_position(names, '{column_name}')], ''), 'NA')"


def build_csv_files_cte(table: str, file_column: str) -> str:
    """Build CTEs that parse CSV lines into ``files.header`` and ``all_records.fields``."""
    return f"""
cut AS (
    SELECT *, list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: trim(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END,
                       ' ' || chr(9))) AS fields
    FROM (SELECT {file_column} AS file, modified_at, line_no,
                 line_no = min(line_no) OVER (PARTITION BY {file_column}) AS is_header,
                 CASE WHEN is_header AND line[1] = chr(65279) THEN line[2:] ELSE line END AS text
          FROM {table})),
files AS (
    SELECT file, max(modified_at) AS modified_at, regexp_extract(file, '[^/]*$') AS name,
           coalesce(any_value(fields) FILTER (is_header AND text <> ''), []) AS header
    FROM cut GROUP BY file),
all_records AS (
    SELECT file, line_no, header, fields, len(fields) <> len(header) AS ragged
    FROM cut JOIN files USING (file) WHERE NOT is_header AND text <> '')"""


def build_submissions_cte(
    table: str, condition: str = "contains(name, 'FY24Q4')"
) -> str:
    """Build the ``submissions`` (CSV files matching ``condition``) and ``ingested`` (rows) CTEs."""
    return f"""{build_csv_files_cte(table, "file_name")},
submissions AS (
    SELECT file, list_transform(header, lambda n: lower(n)) AS written,
           list_transform(header, lambda n: CASE lower(n)
               WHEN 'org unit' THEN 'orgunit' WHEN 'dataelementid' THEN 'dataelement'
               WHEN 'attroptioncombo' THEN 'attributeoptioncombo' ELSE lower(n) END) AS names
    FROM files WHERE {condition} AND ends_with(name, '.csv')),
ingested AS (
    SELECT file AS file_name, {", ".join(f"{get_field_sql(name)} AS {name}" for name in FLAT_FILE_COLUMNS)}
    FROM all_records JOIN submissions USING (file) WHERE NOT ragged)"""


END_DATE_SQL = f"""coalesce({parse_iso_date_sql("enddate")}, CASE WHEN regexp_full_match(enddate, '[0-9]{{8}}')
    THEN try_cast(enddate[1:4] || '-' || enddate[5:6] || '-' || enddate[7:8] AS DATE) END)"""

ACTIVE_MECHANISMS_CTE = rf"""
active AS (
    SELECT uid, code AS mech_code, mechanism AS mech_name,
           CASE WHEN short_name IS NOT NULL THEN short_name
                WHEN mechanism IS NULL THEN code
                WHEN regexp_matches(mechanism, '\(.*\)')
                    THEN regexp_extract(mechanism, '\((.*)\)', 1)
                WHEN len(regexp_extract_all(mechanism, '[^\s\v\x85\pZ]+')) <= 3 THEN mechanism
                ELSE code || ' - ' || regexp_extract(mechanism, '^[^ ]*( [^ ]*)?') || '...'
           END AS mech_shortname,
           partner AS prime_partner_name
    FROM mechanisms LEFT JOIN partner_roster ON code = partner_roster.mech_code
    WHERE NOT contains(partner, 'Dedupe') AND NOT contains(partner, 'TBD')
      AND {END_DATE_SQL} > DATE '2025-01-01'),
routes AS (
    SELECT uid, regexp_replace(regexp_replace(mech_shortname, '&', 'and'), ':', '') AS im
    FROM active QUALIFY count(*) OVER (PARTITION BY uid) = 1 AND mech_shortname IS NOT NULL)"""

CURRENT_COMBOS_CTE = """
current_combos AS (
    SELECT * FROM element_combos WHERE datasetuid IN (
        SELECT uid FROM data_sets WHERE name LIKE 'MER Results%' AND name NOT LIKE '%FY%'))"""

USABLE_ROWS_CTE = f"""
usable AS (
    SELECT {ID_COLUMNS_SQL}, try_cast(value AS DECIMAL(16, 4)) AS value, received_at, file_id, line_no
    FROM flat_rows WHERE {HAS_IDS_SQL} AND regexp_full_match(flat_rows.value, {NUMBER_PATTERN_SQL}))"""

CELLS_CTE = f"""{USABLE_ROWS_CTE},
cells AS (
    SELECT * FROM usable QUALIFY row_number() OVER (
        PARTITION BY {ID_COLUMNS_SQL} ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)"""

NAMED_CELLS_CTE = f"""{CELLS_CTE},
named_cells AS (
    SELECT cells.*, indicator,
           CASE WHEN regexp_full_match(period, {QUARTER_PATTERN_SQL})
                THEN try_cast(period[1:4] AS INT) + (period[6] = '4')::INT END AS fiscal_year,
           try_cast(period[6] AS INT) % 4 + 1 AS fiscal_quarter
    FROM cells LEFT JOIN (
        SELECT dataelementuid, split_part(min(shortname), ' ', 1) AS indicator
        FROM element_combos WHERE shortname IS NOT NULL GROUP BY dataelementuid
    ) ON dataelementuid = dataelement)"""

LEVEL_LABELS_CTE = """
level_labels AS (
    SELECT countryuid, unnest(['country', 'psnu', 'community', 'facility']) AS label,
           unnest([country, prioritization, community, facility]) AS level,
           unnest([1, 2, 3, 4]) AS label_order
    FROM org_levels)"""

LOWER_UNITS_CTE = """
lower_units AS (
    SELECT * FROM org_units WHERE countryuid IS NOT NULL
    QUALIFY orgunit_level > min(orgunit_level) OVER (PARTITION BY countryuid))"""

HIERARCHY_CTE = f"""{LEVEL_LABELS_CTE}, {LOWER_UNITS_CTE},
hierarchy AS (
    SELECT u.regionorcountry_code, u.regionorcountry_name, u.orgunit_internal_id AS orgunit_uid,
           u.orgunit_name, u.orgunit_level::VARCHAR AS orgunit_level, label AS orgunit_type,
           CASE level WHEN l.facility THEN u.orgunit_internal_id ELSE '~' END AS facilityuid,
           CASE level WHEN l.facility THEN u.orgunit_name
                ELSE 'Data reported above facility level' END AS facility,
           CASE level WHEN l.facility THEN u.orgunit_parent_internal_id
                WHEN l.community THEN u.orgunit_internal_id ELSE '~' END AS communityuid,
           CASE level WHEN l.facility THEN u.orgunit_parent WHEN l.community THEN u.orgunit_name
                ELSE 'Data reported above community level' END AS community,
           CASE level WHEN l.facility THEN p.orgunit_parent_internal_id
                WHEN l.community THEN u.orgunit_parent_internal_id
                WHEN l.prioritization THEN u.orgunit_internal_id ELSE '~' END AS psnuuid,
           CASE level WHEN l.facility THEN p.orgunit_parent WHEN l.community THEN u.orgunit_parent
                WHEN l.prioritization THEN u.orgunit_name
                ELSE 'Data reported above psnu level' END AS psnu
    FROM lower_units u
    JOIN org_levels l ON l.countryuid = u.countryuid
    JOIN level_labels n ON n.countryuid = u.countryuid AND n.level = u.orgunit_level
    LEFT JOIN lower_units p ON p.orgunit_internal_id = u.orgunit_parent_internal_id)"""


def build_validation_cte(table: str) -> str:
    """Build the ``checked`` (rows with validation flags) and ``imported`` (no errors) CTEs."""
    missing_key_sql = " OR ".join(
        f"coalesce(trim(r.{name}, ' '), '') = ''" for name in ID_COLUMNS_SQL.split(", ")
    )
    return f"""{ACTIVE_MECHANISMS_CTE}, {CURRENT_COMBOS_CTE},
checked AS (
    SELECT *, missing_key OR bad_period OR unknown_orgunit OR unknown_mechanism
              OR unknown_element_combo OR bad_value AS rejected
    FROM (
        SELECT r.*, coalesce(routes.im, 'unrouted') AS im, {missing_key_sql} AS missing_key,
               period IS DISTINCT FROM expected_period AS bad_period,
               NOT EXISTS (FROM org_units WHERE orgunit_internal_id = r.orgunit) AS unknown_orgunit,
               routes.uid IS NULL AS unknown_mechanism,
               NOT EXISTS (FROM current_combos c WHERE c.dataelementuid = r.dataelement
                           AND c.categoryoptioncombouid = r.categoryoptioncombo)
                   AS unknown_element_combo,
               NOT coalesce(regexp_full_match(value, {NUMBER_PATTERN_SQL}), false) AS bad_value,
               NOT bad_value AND try_cast(value AS DECIMAL(16, 4)) < 0 AS negative_value,
               count(*) OVER (PARTITION BY file_id, {ID_COLUMNS_SQL}) > 1 AS duplicate_row
        FROM {table} r LEFT JOIN routes ON routes.uid = r.attributeoptioncombo)),
imported AS (SELECT * FROM checked WHERE NOT rejected)"""
