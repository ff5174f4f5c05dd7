"""Parse CPU percentages from ring buffer XML health records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.text import regexp_extract_as

# Fast path for the layout that servers use for nearly every record. Any match is well-formed, so it can skip the
# XML parser, which is about 100x more expensive.
_STANDARD_RECORD_PATTERN = (
    r'\A<Record id ?= ?"\w*" type ?= ?"\w*" time ?= ?"\w*"><SchedulerMonitorEvent><SystemHealth>'
    r"<ProcessUtilization>([-+?.\w ]*)</ProcessUtilization><SystemIdle>([-+?.\w ]*)</SystemIdle>"
    r"(?:<([A-Za-z]+)>[-+?.\w ]*</\3>){0,16}</SystemHealth></SchedulerMonitorEvent></Record>\z"
)
_XML_DECLARATION_PATTERN = r"\A\x{FEFF}?(?:<\?xml\s[^<>]*\?>)?"
_WRAPPER_TAG = "fleetvitals-envelope"
_SYSTEM_HEALTH_XPATH = "/*[count(*) = 1 and not(text()[normalize-space()])]/Record/SchedulerMonitorEvent/SystemHealth"
_INTEGER_PATTERN = r"\s*([-+]?[0-9]+)\s*"


def extract_cpu_reading(record_xml: Column) -> Column:
    """Extract the record's process and idle CPU values as a ``process|idle`` string.

    Parse the result with ``process_percent`` and ``idle_percent``; both return null for malformed XML.
    """
    regex_reading = F.regexp_replace(record_xml, _STANDARD_RECORD_PATTERN, "$1|$2")
    return F.when(record_xml.rlike(_STANDARD_RECORD_PATTERN), regex_reading).when(
        record_xml.contains("</Record") & record_xml.contains("</ProcessUtilization"),
        _parse_with_xpath(record_xml),
    )


def process_percent(reading: Column | str) -> Column:
    return regexp_extract_as(reading, rf"\A{_INTEGER_PATTERN}\|[^|]*\z", "int")


def idle_percent(reading: Column | str) -> Column:
    return regexp_extract_as(reading, rf"\A[^|]*\|{_INTEGER_PATTERN}\z", "int")


def _parse_with_xpath(record_xml: Column) -> Column:
    """Extract the CPU reading with XPath, returning null for malformed XML.

    XPath respects case and order but fails the task on malformed XML, so ``from_xml`` validates the record first.
    ``from_xml`` stops at the end of the root element; the wrapper element makes it check trailing content too.
    """
    wrapped_xml = F.concat(
        F.lit(f"<{_WRAPPER_TAG}>"),
        F.regexp_replace(record_xml, _XML_DECLARATION_PATTERN, ""),
        F.lit(f"</{_WRAPPER_TAG}>"),
    )
    parsed = F.from_xml(
        wrapped_xml,
        f"`{_WRAPPER_TAG}` string",
        {"columnNameOfCorruptRecord": _WRAPPER_TAG},
    )
    xpath = f"concat({_SYSTEM_HEALTH_XPATH}/ProcessUtilization, '|', {_SYSTEM_HEALTH_XPATH}/SystemIdle)"
    is_well_formed = ~record_xml.contains(_WRAPPER_TAG) & parsed[_WRAPPER_TAG].isNull()
    return F.when(is_well_formed, F.xpath_string(wrapped_xml, F.lit(xpath)))
