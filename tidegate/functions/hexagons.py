"""Vectorised Spark functions for H3, the hierarchical hexagonal geospatial index.

H3 projects the globe onto the twenty faces of an icosahedron and overlays a hexagonal lattice on each.
Lattice points are represented as complex numbers. Each resolution shrinks the lattice by sqrt(7) and
rotates it slightly, in alternating directions. A cell index encodes one of the 122 base cells,
followed by one digit per resolution for the step from parent to child.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tidegate.functions.geometry import NM_PER_DEGREE, Point
from tidegate.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The H3 icosahedron, indexed by face number: the latitude and longitude of the face's centre and
# the azimuth of its first axis, in radians.
_FACES = np.array(
    [
        (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
        (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
        (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
        (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
        (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
        (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
        (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
        (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
        (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
        (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
        (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
        (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
        (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
        (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
        (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
        (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
        (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
        (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
        (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
        (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
    ]
)
_BASE_SPACING = (3 - 5**0.5) / 2

# The six neighbour offsets, anticlockwise from the first axis, and the H3 digit for each.
_STEPS = np.exp(1j * np.pi / 3 * np.arange(6))
_DIGITS = np.array([4, 6, 2, 3, 1, 5])
# A pentagon has no digit 1. These are its five directions, anticlockwise from its home face.
_PENTAGON_STEPS = np.array([3, 5, 0, 1, 2])

# The base cells with descendants on a face: the centre cell, its six neighbours, the three pentagons at
# the face's vertices, and six just beyond its edges.
_BASE_POINTS = np.array([0, *_STEPS, *(2 * _STEPS[::2]), *(_STEPS * (1 + _STEPS[1]))])
_CORNERS = range(7, 10)
# Faces share the base cells on their edges and vertices. For each band of five faces, these are the shared
# points for which a face is the home face. The first and last faces also each own a polar vertex.
_HOME_FACE_LOOKUP = ((2, 4), (6, 7), (2, 7), (4, 6))


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def _face_frames() -> tuple[np.ndarray, np.ndarray]:
    """Return each face's centre, and its two axes as the real and imaginary parts of one vector."""
    lat, lon, azimuth = _FACES.T
    centre = _unit_vectors(lat, lon)
    north = _unit_vectors(lat + np.pi / 2, lon)
    return (
        centre,
        (north + 1j * np.cross(centre, north)) * np.exp(1j * azimuth)[:, None],
    )


_CENTRES, _AXES = _face_frames()


def _project_to_sphere(face: np.ndarray, coords: np.ndarray) -> np.ndarray:
    ray = _CENTRES[face] + (_BASE_SPACING * coords[..., None].conj() * _AXES[face]).real
    return ray / np.linalg.norm(ray, axis=-1, keepdims=True)


def _project_to_face(face: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (
        (vectors * _AXES[face]).sum(axis=-1)
        / (vectors * _CENTRES[face]).sum(axis=-1)
        / _BASE_SPACING
    )


def _heading(step: np.ndarray) -> np.ndarray:
    return np.rint(np.angle(step) * 3 / np.pi).astype(int) % 6


def _base_cell_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookups by face and base point: the base cell number, and its home-frame rotations per first step."""
    vectors = _project_to_sphere(np.arange(20)[:, None], _BASE_POINTS[None, :])
    home_points = [
        (face, i)
        for face in range(20)
        for i in (0, 1, 3, 5, *_HOME_FACE_LOOKUP[face // 5])
    ] + [(0, 7), (19, 7)]
    # Base cells are numbered from north to south.
    home_points.sort(key=lambda home_point: -vectors[home_point][2])
    base_cells = np.einsum(
        "fpi,ci->fpc", vectors, [vectors[home_point] for home_point in home_points]
    ).argmax(axis=-1)

    rotations = np.zeros((*base_cells.shape, 6), dtype=int)
    first_step = np.arange(6)
    for (face, point_idx), base_cell in np.ndenumerate(base_cells):
        home_face, home_idx = home_points[base_cell]
        inward = -_BASE_POINTS[point_idx]
        if point_idx in _CORNERS:
            vertex = vectors[face, point_idx]
            to_home, to_face = (
                np.cross(vertex, _CENTRES[index]) for index in (home_face, face)
            )
            face_offset = round(
                np.arctan2(np.cross(to_home, to_face) @ vertex, to_home @ to_face)
                * 2.5
                / np.pi
            )
            heading_offset = (first_step - _heading(inward) + 3) % 6 - 3
            rotations[face, point_idx] = (
                _PENTAGON_STEPS[(face_offset + heading_offset) % 5] - first_step
            )
        elif home_face != face:
            rotations[face, point_idx] = _heading(
                (_project_to_face(home_face, _CENTRES[face]) - _BASE_POINTS[home_idx])
                / inward
            )
    return base_cells, rotations


_BASE_NUMBERS, _TURNS = _base_cell_tables()


def _nearest_lattice_point(coords: np.ndarray) -> np.ndarray:
    """Snap to the hexagonal lattice by rounding in its two rectangular sublattices and taking the closer point."""
    candidates = [
        shift
        + np.rint((coords - shift).real)
        + 1j * 3**0.5 * np.rint((coords - shift).imag / 3**0.5)
        for shift in (0, _STEPS[1])
    ]
    return np.where(
        np.abs(coords - candidates[0]) <= np.abs(coords - candidates[1]), *candidates
    )


def _scale(resolution: int) -> complex:
    """Return the complex factor that converts base coordinates to coordinates at `resolution`."""
    return 7 ** (resolution // 2) * (3 - _STEPS[1]) ** (resolution % 2)


def _locate(
    lat: pd.Series, lon: pd.Series, resolution: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the face and lattice point of each position."""
    vectors = _unit_vectors(np.radians(lat.to_numpy()), np.radians(lon.to_numpy()))
    face = np.einsum("ni,fi->nf", vectors, _CENTRES).argmax(axis=1)
    return face, _nearest_lattice_point(
        _project_to_face(face, vectors) * _scale(resolution)
    )


def _encode_cell_index(
    face: np.ndarray, cell: np.ndarray, resolution: int
) -> np.ndarray:
    steps = {}
    first_step = np.zeros(len(cell), dtype=int)
    for level in range(resolution, 0, -1):
        scale_ratio = _scale(level) / _scale(level - 1)
        parent = _nearest_lattice_point(cell / scale_ratio)
        step, cell = cell - parent * scale_ratio, parent
        steps[level] = is_off_centre, heading = np.abs(step) > 0.5, _heading(step)
        first_step = np.where(is_off_centre, heading, first_step)

    point_idx = np.abs(cell[:, None] - _BASE_POINTS).argmin(axis=1)
    rotations = _TURNS[face, point_idx, first_step]
    index = (
        1 << 59
        | resolution << 52
        | _BASE_NUMBERS[face, point_idx] << 45
        | (1 << 3 * (15 - resolution)) - 1
    )
    for level, (is_off_centre, heading) in steps.items():
        index |= is_off_centre * _DIGITS[(heading + rotations) % 6] << 3 * (15 - level)
    return index


def hex_cell(location: Point, resolution: int) -> Column:
    """Return the 64-bit H3 index of the cell containing a valid position, at a resolution from 0 to 15."""

    @pandas_udf("long")
    def cell(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series(_encode_cell_index(*_locate(lat, lon, resolution), resolution))

    return cell(*location)


def hex_centre(location: Point, resolution: int) -> Column:
    """Return the `latitude` and `longitude` of the containing cell's centre, projected from the position's face."""

    @pandas_udf("latitude double, longitude double")
    def centre(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        face, cell = _locate(lat, lon, resolution)
        x, y, z = _project_to_sphere(face, cell / _scale(resolution)).T
        return pd.DataFrame(
            {
                "latitude": np.degrees(np.arcsin(z)),
                "longitude": np.degrees(np.arctan2(y, x)),
            }
        )

    return centre(*location)


def shortest_edge_nm(resolution: int) -> float:
    """Return a lower bound on cell edge length. Points closer than this are in the same or adjacent cells."""
    # Near the vertices of a face the projection shrinks cells, to no less than 0.6 of their size.
    return float(
        0.6 * np.degrees(_BASE_SPACING / 3**0.5) * NM_PER_DEGREE / 7 ** (resolution / 2)
    )
