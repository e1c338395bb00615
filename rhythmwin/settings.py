"""Parameters of the pipeline, with the shipped defaults.

Plain frozen dataclasses: every job takes them as keyword arguments, so a
caller can change one value without touching configuration files.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

# The four rhythm classes the datasets are built for, in label_id order:
# normal sinus rhythm, atrial fibrillation, atrial flutter, atrial tachycardia.
DEFAULT_CLASSES: tuple[str, ...] = ("N", "AFIB", "AFL", "AT")

# Labels removed from the class-balance report before any scheme is applied
# (AB is an annotation artefact label, not a rhythm).
REPORT_DROP_LABELS: tuple[str, ...] = ("AB",)

# Label schemes of the class-balance report.  Each maps the four core classes
# to themselves; the value says what happens to every other label.
#   svt:   NOD and PAT become SVT, all other labels are dropped
#   other: every other label becomes OTHER
#   6:     NOD and PAT keep their label, all other labels are dropped
LABEL_SCHEMES: tuple[str, ...] = ("svt", "other", "6")

# Sample-count block size of decoded signals.
SIGNAL_BLOCK_SAMPLES = 65_536


@dataclass(frozen=True)
class SplitSettings:
    seed: int = 42
    train: float = 0.70
    val: float = 0.15
    test: float = 0.15
    only_annotated: bool = True

    def check(self) -> None:
        total = self.train + self.val + self.test
        if abs(total - 1.0) > 1e-9:
            raise ValueError(f"split ratios must sum to 1 (got {total!r})")


@dataclass(frozen=True)
class DatasetSettings:
    win_sec: float = 30.0
    stride_sec: float | None = 5.0  # None: windows side by side
    channels: str = "both"
    majority_thr: float = 0.60
    classes: tuple[str, ...] = DEFAULT_CLASSES
    chunk_size: int = 4096
    fmt: str = "npy"

    def __post_init__(self) -> None:
        if self.stride_sec is None:
            object.__setattr__(self, "stride_sec", self.win_sec)

    def check(self) -> None:
        if not (self.win_sec > 0 and self.stride_sec > 0):
            raise ValueError("win_sec and stride_sec must be positive")
        if self.channels not in ("both", "ecg1", "ecg2"):
            raise ValueError(f"channels must be both, ecg1 or ecg2 (got {self.channels!r})")
        if self.chunk_size <= 0:
            raise ValueError("chunk_size must be positive")
        if self.fmt != "npy":
            raise ValueError(f"unsupported dataset format {self.fmt!r} (only npy)")

    def tag(self) -> str:
        """Dataset tag: win30s_stride5s_both_4c_npy for the shipped settings."""
        return (
            f"win{int(self.win_sec)}s_stride{int(self.stride_sec)}s_"
            f"{self.channels}_{len(self.classes)}c_{self.fmt}"
        )

    def as_record(self) -> dict:
        d = asdict(self)
        d["classes"] = list(self.classes)
        return d


@dataclass(frozen=True)
class TrainSettings:
    model: str = "logreg"
    batch_size: int = 256
    lr: float = 0.001
    epochs: int = 3
    steps_per_epoch: int = 0
    shuffle: bool = True
    seed: int = 42
    log_every: int = 25
    warmup_batches: int = 10
    profile_batches: int = 150
    iters_per_epoch: int = 30
    reg_param: float = 1e-4
    # Epoch fits submitted together (each is its own Spark job).
    fit_parallelism: int = 3
    extra: dict = field(default_factory=dict)
