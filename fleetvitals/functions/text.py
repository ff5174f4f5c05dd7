"""Parse and normalize the names, versions and paths reported by the monitored servers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import as_column

MIN_NON_LEGACY_MAJOR = 11
VOLUME_NAME_LENGTH = 255


def name_key(name: Column | str) -> Column:
    """Normalize a name for comparison, ignoring case and trailing spaces as the servers do."""
    return F.lower(F.rtrim(name))


def strip_service_prefix(object_name: Column | str) -> Column:
    """Remove the service prefix, up to and including the first colon, from a counter object name."""
    return F.substr(as_column(object_name), F.instr(object_name, ":") + 1)


def regexp_extract_as(text: Column | str, pattern: str, data_type: str) -> Column:
    """Extract the first capture group as ``data_type``, or null if there is no match or the cast fails."""
    return F.regexp_extract(text, pattern, 1).try_cast(data_type)


def version_major(version: Column | str) -> Column:
    """Extract the version up to one digit after the first dot, e.g. 10.5 for ``10.50.1600.1``."""
    return regexp_extract_as(version, r"\A([0-9]{1,8}\.[0-9])", "decimal(10,2)")


def version_minor(version: Column | str) -> Column:
    """Extract the build number (the second-to-last component), e.g. 1600 for ``10.50.1600.1``."""
    return regexp_extract_as(
        version, r"(?:\A|\.)([0-9]{1,8})\.[^.]*\z", "decimal(10,2)"
    )


def is_legacy(version: Column | str) -> Column:
    """Return whether the server populates the legacy memory columns. Unparseable versions are not legacy."""
    major = regexp_extract_as(version, r"\A([0-9]+)\.[0-9]", "int")
    return F.coalesce(major < MIN_NON_LEGACY_MAJOR, F.lit(False))


def extract_volume(physical_name: Column | str) -> Column:
    """Extract the UNC share or uppercased drive from a file path, falling back to the path itself."""
    path = F.ltrim(physical_name)
    drive_end = F.locate("\\", path, 3)
    volume = (
        F.when(path.startswith("\\\\"), F.substring_index(path, "\\", 4))
        .when(drive_end > 0, F.upper(F.left(path, drive_end - 1)))
        .otherwise(as_column(physical_name))
    )
    return F.substring(volume, 1, VOLUME_NAME_LENGTH)
