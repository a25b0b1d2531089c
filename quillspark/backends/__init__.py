"""Model backends.

A backend turns texts into token ids and token ids into one pooled vector per row; the
linear head, softmax and fold averaging are shared (``quillspark.backends.base``).  Backends
are small picklable specs: heavy state is built lazily on each worker and cached there.
"""

from quillspark.backends.base import Backend, masked_mean_pool, softmax
from quillspark.backends.standin import StandinModel

__all__ = ["Backend", "StandinModel", "masked_mean_pool", "softmax"]
