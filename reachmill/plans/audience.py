"""Campaign audience and user profiles. IDs of 0 and below are placeholders, not users."""

from pyspark.sql import DataFrame

from reachmill.functions.codes import CRM_STATUSES, decode
from reachmill.operators.joins import with_lookup_names
from reachmill.sources.schemas import get_stage_columns
from reachmill.sources.tables import Sources

# Maps each profile attribute to its ID column and lookup kind.
PROFILE_LOOKUPS = {
    "user_type": ("user_type_id", "usertypes"),
    "degree_name": ("degree_id", "degrees"),
    "zone": ("zone_id", "zones"),
    "speciality": ("primary_specialty", "specialties"),
    "city": ("city_id", "cities"),
    "state": ("state_id", "states"),
    "country": ("country_id", "countries"),
    "medical_council": ("council_id", "councils"),
}


def resolve_profiles(user_index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return all profiles with lookup names resolved and the CRM status decoded."""
    return (
        with_lookup_names(user_index.where("uid > 0"), lookups, PROFILE_LOOKUPS)
        .withColumn("crmstatus", decode("crmstatus", CRM_STATUSES))
        .withColumnsRenamed({"uid": "user_master_id", "gender": "sex"})
        .select(*get_stage_columns("user_profiles"))
    )


def account_types(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each account's ``uid`` and ``usertype``, which may differ from the profile's type."""
    lookup_specs = {"usertype": ("master_user_type_id", "account_types")}
    enriched = with_lookup_names(
        accounts.where("user_master_id > 0"), lookups, lookup_specs
    )
    return enriched.selectExpr("user_master_id AS uid", "usertype")


def audience(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the user attributes used in reports, excluding accounts without a profile."""
    joined = profiles.select("uid", "speciality", "state").join(accounts, "uid", "left")
    return joined.select("uid", "speciality", "usertype", "state")


def load_profiles(sources: Sources, *attributes: str) -> DataFrame:
    """Load all profiles with only ``uid`` and the requested attributes."""
    lookup_specs = {attribute: PROFILE_LOOKUPS[attribute] for attribute in attributes}
    users = sources["user_data_index"].where("uid > 0")
    return with_lookup_names(users, sources["lookups"], lookup_specs).select(
        "uid", *attributes
    )


def load_audience(sources: Sources) -> DataFrame:
    """Load the audience directly from the source tables."""
    accounts = account_types(sources["user_master"], sources["lookups"])
    return audience(load_profiles(sources, "speciality", "state"), accounts)
