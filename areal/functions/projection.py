"""Conversion between longitude/latitude and transverse Mercator grids.

Uses Krüger's series to the fifth order, as given by Karney, "Transverse Mercator with an accuracy
of a few nanometers" (2011). A conversion is a short list of steps, each a pair of SQL formulas
over the previous x and y, which keeps the expressions small for points and for rings alike.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from areal.functions.columns import evaluate_once

TransformStep = tuple[str, str]

# Row j holds the series coefficients of n, n^2, ..., n^5 for the j-th harmonic, where n is
# the third flattening of the ellipsoid.
_SPHERE_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880),
    (0, 0, 0, 49561 / 161280, -179 / 168),
    (0, 0, 0, 0, 34729 / 80640),
)
_GRID_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512),
    (0, -1 / 48, -1 / 15, 437 / 1440, -46 / 105),
    (0, 0, -17 / 480, 37 / 840, 209 / 4480),
    (0, 0, 0, -4397 / 161280, 11 / 504),
    (0, 0, 0, 0, -4583 / 161280),
)
_CONFORMAL_TO_LATITUDE = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _harmonic_sum_sql(coefficients: Sequence[str], term: str) -> str:
    """Build the SQL sum of `coefficient * term`, replacing K in `term` with 2, 4, 6, ..."""
    return " + ".join(
        f"{coefficient} * {term.replace('K', _double_literal(2 * j))}"
        for j, coefficient in enumerate(coefficients, start=1)
    )


def _series_step(coefficients: Sequence[str]) -> TransformStep:
    return (
        "{x} + ("
        + _harmonic_sum_sql(coefficients, "cos(K * {y}) * sinh(K * {x})")
        + ")",
        "{y} + ("
        + _harmonic_sum_sql(coefficients, "sin(K * {y}) * cosh(K * {x})")
        + ")",
    )


def _grid_to_degrees(parameters: Sequence[str]) -> list[TransformStep]:
    unit, radius, false_easting, equator_northing, central_meridian, *coefficients = (
        parameters
    )
    to_sphere = coefficients[: len(_GRID_TO_SPHERE)]
    to_latitude = coefficients[len(_GRID_TO_SPHERE) :]
    latitude_correction = _harmonic_sum_sql(to_latitude, "sin(K * {y})")
    return [
        (
            f"({{x}} * {unit} - {false_easting}) / {radius}",
            f"({{y}} * {unit} - {equator_northing}) / {radius}",
        ),
        _series_step(to_sphere),
        ("atan2(sinh({x}), cos({y}))", "asin(sin({y}) / cosh({x}))"),
        (
            f"degrees({{x}}) + {central_meridian}",
            f"degrees({{y}} + ({latitude_correction}))",
        ),
    ]


@dataclass(frozen=True)
class PerRowGrid:
    """A source grid that varies by row, with its projection `parameters` stored in `column`."""

    column: str

    def to_degrees(self) -> list[TransformStep]:
        num_parameters = len(UTM_METRES.parameters())
        return _grid_to_degrees(
            [f"{self.column}[{index}]" for index in range(num_parameters)]
        )


@dataclass(frozen=True)
class GeographicSystem:
    """A geographic coordinate system with longitude as x and latitude as y."""

    def parameters(self) -> list[float]:
        return []

    def to_degrees(self) -> list[TransformStep]:
        return []

    def from_degrees(self) -> list[TransformStep]:
        return []


@dataclass(frozen=True)
class TransverseMercator:
    """A projected grid. Angles are in degrees, offsets in metres; `unit` is metres per grid unit."""

    central_meridian: float
    origin_latitude: float
    scale: float
    false_easting: float
    false_northing: float = 0.0
    unit: float = 1.0
    semi_major_axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def to_degrees(self) -> list[TransformStep]:
        return _grid_to_degrees([_double_literal(value) for value in self.parameters()])

    def parameters(self) -> list[float]:
        """Return the inverse projection parameters in the order `PerRowGrid` expects."""
        return [
            self.unit,
            self._radius,
            self.false_easting,
            self._equator_northing,
            self.central_meridian,
            *self._factors(_GRID_TO_SPHERE),
            *self._factors(_CONFORMAL_TO_LATITUDE),
        ]

    def from_degrees(self) -> list[TransformStep]:
        unit = _double_literal(self.unit)
        radius = _double_literal(self._radius)
        e = _double_literal(self._eccentricity)
        return [
            (
                f"radians({{x}} - {_double_literal(self.central_meridian)})",
                "sin(radians({y}))",
            ),
            ("{x}", f"sinh(atanh({{y}}) - {e} * atanh({e} * {{y}}))"),
            ("atanh(sin({x}) / sqrt(1D + {y} * {y}))", "atan2({y}, cos({x}))"),
            _series_step(
                [
                    _double_literal(coefficient)
                    for coefficient in self._factors(_SPHERE_TO_GRID)
                ]
            ),
            (
                f"({{x}} * {radius} + {_double_literal(self.false_easting)}) / {unit}",
                f"({{y}} * {radius} + {_double_literal(self._equator_northing)}) / {unit}",
            ),
        ]

    @property
    def _n(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def _eccentricity(self) -> float:
        return 2 * math.sqrt(self._n) / (1 + self._n)

    @property
    def _radius(self) -> float:
        """The scaled rectifying radius: grid metres per radian along the central meridian."""
        n = self._n
        return self.scale * self.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def _equator_northing(self) -> float:
        e = self._eccentricity
        sin_lat = math.sin(math.radians(self.origin_latitude))
        conformal_lat = math.atan(
            math.sinh(math.atanh(sin_lat) - e * math.atanh(e * sin_lat))
        )
        coefficients = enumerate(self._factors(_SPHERE_TO_GRID), start=1)
        arc = conformal_lat + sum(
            c * math.sin(2 * j * conformal_lat) for j, c in coefficients
        )
        return self.false_northing - self._radius * arc

    def _factors(self, table: Sequence[Sequence[float]]) -> list[float]:
        return [
            sum(c * self._n**power for power, c in enumerate(row, start=1))
            for row in table
        ]


@dataclass(frozen=True)
class Nad27System:
    """A source coordinate system on the North American Datum of 1927, used by older parcel maps.

    Coordinates are shifted to the current datum using the abridged Molodensky formulas with the
    mean shift for the contiguous United States, which is accurate to about five metres.
    """

    system: GeographicSystem | TransverseMercator

    def to_degrees(self) -> list[TransformStep]:
        # Geocentric translation in metres, and the Clarke 1866 ellipsoid parameters.
        dx, dy, dz = -8, 160, 176
        semi_major = 6378206.4
        flattening = 1 / 294.9786982
        ellipsoid_correction = semi_major * (
            1 / UTM_METRES.inverse_flattening - flattening
        ) + flattening * (UTM_METRES.semi_major_axis - semi_major)
        e2 = flattening * (2 - flattening)
        curvature_factor = f"sqrt(1 - {_double_literal(e2)} * pow(sin({{y}}), 2))"
        east = f"({dy} * cos({{x}}) - {dx} * sin({{x}}))"
        north = (
            f"({dz} * cos({{y}}) - ({dx} * cos({{x}}) + {dy} * sin({{x}})) * sin({{y}})"
            f" + {_double_literal(ellipsoid_correction)} * sin(2 * {{y}}))"
        )
        datum_shift = (
            f"degrees({{x}} + {east} * {curvature_factor} / ({_double_literal(semi_major)} * cos({{y}})))",
            f"degrees({{y}} + {north} * pow({curvature_factor}, 3) / {_double_literal(semi_major * (1 - e2))})",
        )
        return [
            *self.system.to_degrees(),
            ("radians({x})", "radians({y})"),
            datum_shift,
        ]


CoordinateSystem = GeographicSystem | TransverseMercator | Nad27System | PerRowGrid

# The three coordinate systems used by the source layers, all on the GRS 80 ellipsoid.
DEGREES = GeographicSystem()
STATE_PLANE_FEET = TransverseMercator(
    central_meridian=-90.5,
    origin_latitude=35 + 50 / 60,
    scale=1 - 1 / 15000,
    false_easting=250_000,
    unit=1200 / 3937,
)
UTM_METRES = TransverseMercator(
    central_meridian=-93, origin_latitude=0, scale=0.9996, false_easting=500_000
)


def _build_transform_steps(
    source: CoordinateSystem, target: CoordinateSystem
) -> list[TransformStep]:
    return [] if source == target else source.to_degrees() + target.from_degrees()


def reproject_rings(
    rings: str, source: CoordinateSystem, target: CoordinateSystem
) -> Column:
    """Reproject every vertex in the column named by `rings`, preserving vertex order."""
    ring_sql = "ring"
    for step in _build_transform_steps(source, target):
        x, y = (formula.format(x="p.x", y="p.y") for formula in step)
        ring_sql = f"transform({ring_sql}, p -> named_struct('x', {x}, 'y', {y}))"
    return expr(f"transform({rings}, ring -> {ring_sql})")


def reproject_points(
    points_df: DataFrame, source: CoordinateSystem, target: CoordinateSystem
) -> DataFrame:
    """Reproject the x and y columns of `points_df` from `source` to `target`."""
    for step in _build_transform_steps(source, target):
        x, y = (expr(formula.format(x="x", y="y")) for formula in step)
        points_df = points_df.withColumns({"x": x, "y": y})
    other_columns = [name for name in points_df.columns if name not in ("x", "y")]
    return points_df.select(*other_columns, evaluate_once(x="x", y="y"))
