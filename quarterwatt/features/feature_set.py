"""Specification of a model's feature columns and label."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


@dataclass(frozen=True)
class FeatureSet:
    """Ordered feature columns and a label.

    `categories` maps each categorical feature to its cardinality, with zero-based codes. Cardinalities
    are declared rather than fitted, so a month unseen during training can still be scored.
    """

    names: tuple[str, ...]
    label: str
    categories: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, json_str: str) -> "FeatureSet":
        """Deserialize a feature set from the output of `to_json`."""
        spec = json.loads(json_str)
        return cls(tuple(spec["names"]), spec["label"], spec["categories"])

    def to_json(self) -> str:
        """Serialize the feature set to JSON for storage with a model or an export."""
        return json.dumps(asdict(self))

    def array(self) -> Column:
        """Return the features as a single array column of doubles."""
        return F.array(*(col(name).cast("double") for name in self.names))

    def metadata(self) -> dict:
        """Return the MLlib column metadata that holds a feature vector's names and cardinalities."""
        attributes = [
            {"idx": index, "name": name} for index, name in enumerate(self.names)
        ]
        numeric = [attr for attr in attributes if attr["name"] not in self.categories]
        nominal = [
            attr | {"num_vals": self.categories[attr["name"]]}
            for attr in attributes
            if attr not in numeric
        ]
        attrs_by_type = {
            attr_type: attrs
            for attr_type, attrs in (("numeric", numeric), ("nominal", nominal))
            if attrs
        }
        return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(self.names)}}
