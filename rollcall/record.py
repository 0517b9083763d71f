"""Access to a voting record's base tables and the derived views used by analyses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.labels import is_cast
from rollcall.operators import gold, lines, participation, silver, similarity
from rollcall.operators.packing import pack_bitmaps
from rollcall.rules import DEFAULT_RULES, Rules
from rollcall.schemas import VOTING_KEY
from rollcall.sources.inputs import read_input
from rollcall.sources.layers import Layer
from rollcall.sources.layout import Terms


@dataclass(frozen=True)
class VotingRecord:
    """Storage-independent access to members, votings and ballots.

    Every property is a lazy DataFrame, and each table is opened on first use. The
    schemas are described in :mod:`rollcall.operators`.
    """

    loaders: Mapping[str, Callable[[], DataFrame]]
    rules: Rules = DEFAULT_RULES

    @classmethod
    def from_archive(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> "VotingRecord":
        """Create a record from the flat input tables ``members``, ``votings``, ``ballots`` and ``list_choices``."""
        loaders = {
            "mps": lambda: silver.mps(read_input(spark, data_dir, "members")),
            "voting_meta": lambda: silver.voting_meta(
                read_input(spark, data_dir, "votings")
            ),
            "ballots": lambda: read_input(spark, data_dir, "ballots"),
            "list_choices": lambda: read_input(spark, data_dir, "list_choices"),
        }
        return cls(loaders, rules)

    @classmethod
    def from_silver(
        cls, layer: Layer, terms: Terms | None = None, rules: Rules = DEFAULT_RULES
    ) -> "VotingRecord":
        """Create a record from a completed silver layer, optionally filtered to ``terms``."""
        layer.finished_version()
        loaders = {
            "mps": lambda: layer.read("mps", terms),
            "voting_meta": lambda: layer.read("voting_meta", terms),
            "ballots": lambda: silver.to_archive_format(layer.read("votes", terms)),
            "list_choices": lambda: silver.to_archive_format(
                layer.read("votes_on_list", terms)
            ),
        }
        return cls(loaders, rules)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> "VotingRecord":
        """Open the record in ``folder``, which may contain either a silver layer or input tables."""
        layer = Layer.silver(spark, folder)
        return (
            cls.from_silver(layer, rules=rules)
            if layer.status().job
            else cls.from_archive(spark, folder, rules)
        )

    @cached_property
    def mps(self) -> DataFrame:
        """Roster entries with their ``person_id``."""
        return self.loaders["mps"]()

    @cached_property
    def voting_meta(self) -> DataFrame:
        """Voting headers."""
        return self.loaders["voting_meta"]()

    @cached_property
    def ballots(self) -> DataFrame:
        """Flat ballots for all voting kinds."""
        return self.loaders["ballots"]()

    @cached_property
    def list_choices(self) -> DataFrame:
        """Flat per-option choices of list votings."""
        return self.loaders["list_choices"]()

    @cached_property
    def electronic(self) -> DataFrame:
        """Bitmap-packed ballots, filtered to votings that match ``rules.kind``."""
        return lines.semi_join_electronic_votings(
            pack_bitmaps(self.ballots), self.voting_meta, self.rules
        )

    @cached_property
    def without_clubs(self) -> DataFrame:
        """Like :attr:`electronic`, but with the club column dropped for more compact packing."""
        return lines.semi_join_electronic_votings(
            pack_bitmaps(self.ballots.drop("club")), self.voting_meta, self.rules
        )

    @cached_property
    def choices(self) -> DataFrame:
        """:attr:`without_clubs` filtered to cast ballots."""
        return self.without_clubs.filter(is_cast(F.col("vote")))

    @cached_property
    def tallied(self) -> DataFrame:
        """:attr:`electronic` with each club's tally and party lines, treating unaffiliated members as one group."""
        return lines.with_electronic_tallies(
            pack_bitmaps(self.ballots), self.voting_meta, self.rules
        )

    @cached_property
    def lined(self) -> DataFrame:
        """Like :attr:`tallied`, but with party lines masked for unaffiliated members."""
        return lines.mask_unaffiliated_lines(self.tallied)

    @cached_property
    def party_lines(self) -> DataFrame:
        """The gold table of party lines per club."""
        return lines.party_lines(self.electronic, self.rules)

    @cached_property
    def loyalty_facts(self) -> DataFrame:
        """The gold fact table of ballots enriched with voting headers, party lines and member data."""
        packed = pack_bitmaps(self.ballots)
        ballots_with_headers = gold.with_headers(packed, self.voting_meta, self.rules)
        # Reuse the partitioning from the header join to compute the party lines.
        ballots_with_lines = lines.with_party_lines_by_key(
            ballots_with_headers, VOTING_KEY, self.rules
        )
        return gold.loyalty_facts(ballots_with_lines, packed, self.mps, self.rules)

    @cached_property
    def mp_vs_all_parties(self) -> DataFrame:
        """The gold table of agreement between people and clubs."""
        return gold.mp_vs_all_parties(self.tallied, self.mps)

    @cached_property
    def mp_career(self) -> DataFrame:
        """The gold table of member summaries."""
        return gold.mp_career(self.lined, self.mps, self.rules)

    @cached_property
    def votes_enriched(self) -> DataFrame:
        """Ballots for all voting kinds, enriched with member names."""
        return participation.votes_enriched(self.ballots, self.mps)

    @cached_property
    def pairs(self) -> DataFrame:
        """Counts of shared votings and matching votes for each pair of members in a term."""
        return similarity.compute_pair_counts(self.choices)

    def register_views(self, *names: str) -> None:
        """Register the named properties, such as ``votes_enriched``, as temp views for ``spark.sql``."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
