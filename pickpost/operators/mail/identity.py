"""Identity resolution: find the member IDs that belong to the same person."""

from pyspark.sql import DataFrame

from pickpost.functions.frames import aggregate
from pickpost.functions.text import ascii_lower
from pickpost.operators.components import connected_components
from pickpost.operators.joins import lookup
from pickpost.sources.mail import MEMBER_KEY


def resolve_identity_groups(recipients: DataFrame) -> DataFrame:
    """Group members who are transitively connected by shared email addresses.

    Addresses are trimmed and ASCII-lowercased before comparison; values without ``@`` are ignored.
    Members who share an address are linked to the one with the lowest ID rather than pairwise, so
    a widely shared address produces only one edge per member.
    """
    valid_recipients = recipients.filter("contains(mail, '@')")
    member_addresses = valid_recipients.selectExpr(
        f"{ascii_lower('trim(mail)')} AS address", f"{MEMBER_KEY} AS a"
    )
    shared_addresses = aggregate(
        member_addresses, ["address"], "min(a) AS b", "max(a) AS last"
    ).filter("b != last")
    members = recipients.selectExpr(f"{MEMBER_KEY} AS node").distinct()
    groups = connected_components(
        members, lookup(member_addresses, shared_addresses, ["address"])
    )
    return groups.toDF(MEMBER_KEY, "group_id", "group_size")
