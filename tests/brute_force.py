"""Plain-Python reference implementations for job results that cannot be expressed in SQL."""

import math
import string
from collections import Counter

import numpy as np

_SEPARATORS = str.maketrans(
    dict.fromkeys("\t\n" + string.punctuation.replace("'", ""), " ")
)


def question_words(text: str | None) -> list[str]:
    return [
        word
        for word in ("_na_" if text is None else text)
        .lower()
        .translate(_SEPARATORS)
        .split(" ")
        if word
    ]


def word_ids(questions: list[dict], size: int) -> dict[str, int]:
    sorted_questions = sorted(questions, key=lambda question: question["qid"])
    counts = Counter(
        word
        for question in sorted_questions
        for word in question_words(question["question_text"])
    )
    return {
        word: rank for rank, (word, _) in enumerate(counts.most_common(size - 1), 1)
    }


def auc(labeled_scores: list[tuple[int, float]]) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        [score for label, score in labeled_scores if label == target_label]
        for target_label in (1, 0)
    )
    return float((1 + np.sign(np.subtract.outer(positives, negatives))).mean() / 2)


def cross_entropy(labeled_scores: list[tuple[int, float]]) -> float:
    probabilities = [
        min(max(score if label else 1 - score, 1e-7), 1 - 1e-7)
        for label, score in labeled_scores
    ]
    return -sum(map(math.log, probabilities)) / len(probabilities)


def resize_images(files: list[dict]) -> dict[str, np.ndarray]:
    """Return the valid images resized to 96 x 96 x 3, keyed by file name."""
    images = {}
    for file in files:
        height, width, channels = shape = [
            file[name] or 0 for name in ("height", "width", "channels")
        ]
        if (
            min(shape) > 0
            and channels in (1, 3)
            and len(file["pixels"] or b"") == math.prod(shape)
        ):
            source = np.frombuffer(file["pixels"], np.uint8).reshape(shape)
            rows, columns = (
                [math.floor((i + 0.5) * size / 96) for i in range(96)]
                for size in (height, width)
            )
            images[file["file_name"]] = source[rows][:, columns].repeat(
                3 // channels, axis=2
            )
    return images


def augment_image(
    image: np.ndarray, shear: float, zoom_row: float, zoom_column: float, flipped: bool
) -> np.ndarray:
    result = np.empty_like(image)
    angle = math.radians(shear)
    for row, column in np.ndindex(96, 96):
        dy, dx = row - 47.5, column - 47.5
        source_offsets = (
            zoom_row * dy - math.sin(angle) * zoom_column * dx,
            math.cos(angle) * zoom_column * dx,
        )
        nearest_index = tuple(
            min(max(round(offset + 47.5), 0), 95) for offset in source_offsets
        )
        result[row, 95 - column if flipped else column] = image[nearest_index]
    return result


def board_features(step: dict) -> list[float] | None:
    """Return the 34 features of a standard board, or None for a non-standard board."""
    point_groups = [
        [step["player"]],
        step["monsters"] or [],
        step["diamonds"] or [],
        step["walls"] or [],
    ]
    points = sum(point_groups, [])
    if list(map(len, point_groups)) != [1, 2, 3, 10] or any(
        not p or len(p) != 2 or None in p for p in points
    ):
        return None
    return sum(points, []) + [
        math.dist(step["player"], monster) for monster in step["monsters"]
    ]
