"""How rows become feature vectors."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundstop.functions.features import SEVERITIES, WEATHER_TYPES


@dataclass(frozen=True)
class Scale:
    """A number enters a model as ``(value - mean) / deviation``. The default leaves it as it is."""

    mean: float = 0.0
    deviation: float = 1.0


@dataclass(frozen=True)
class Encoding:
    """Features in order: a 0/1 flag per listed value of each column in ``categories``, then the ``numbers``.

    Values are compared exactly, and one that is not listed sets no flag.
    """

    categories: Mapping[str, tuple[str | None, ...]]
    numbers: Mapping[str, Scale]
    label: str

    @cached_property
    def slots(self) -> dict[tuple[str, str | None], int]:
        """The feature number of each category column and value."""
        listed = [
            (name, value)
            for name, values in self.categories.items()
            for value in values
        ]
        return {flag: slot for slot, flag in enumerate(listed)}

    @property
    def width(self) -> int:
        return len(self.slots) + len(self.numbers)

    @property
    def measures(self) -> list[str]:
        """The numeric columns, the label last."""
        return [*self.numbers, self.label]

    def without(self, *names: str) -> "Encoding":
        """This encoding less the features of some columns."""
        return replace(
            self,
            categories={
                name: values
                for name, values in self.categories.items()
                if name not in names
            },
            numbers={
                name: scale for name, scale in self.numbers.items() if name not in names
            },
        )

    def flags(self, name: str) -> list[Column]:
        column = F.col(name)
        return [
            column.eqNullSafe(value).cast("double") for value in self.categories[name]
        ]

    def flag_values(self, row: Mapping[str, object]) -> list[float]:
        """All flags of one collected row."""
        return [float(row[name] == value) for name, value in self.slots]

    def scaled(self, name: str) -> Column:
        scale = self.numbers[name]
        return (
            F.col(name)
            if scale == Scale()
            else (F.col(name) - scale.mean) / scale.deviation
        )

    def features(self) -> Column:
        """All features as an array. ``pyspark.ml.functions.array_to_vector`` turns it into ML input."""
        flags = [flag for name in self.categories for flag in self.flags(name)]
        return F.array(*flags, *map(self.scaled, self.numbers))


def build_weather_encoding(*prefixes: str) -> Encoding:
    """The 14 weather features once per prefix of the columns type, severity and precip_in."""
    vocabulary = {"type": WEATHER_TYPES, "severity": SEVERITIES}
    return Encoding(
        categories={
            prefix + name: values
            for prefix in prefixes
            for name, values in vocabulary.items()
        },
        numbers={f"{prefix}precip_in": Scale() for prefix in prefixes},
        label="delay_weather_min",
    )


WEATHER_ENCODING = build_weather_encoding("")
