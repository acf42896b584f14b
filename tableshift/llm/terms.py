"""Terms of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""

from __future__ import annotations

import numpy as np

IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[ord("0") : ord("9") + 1] = True
IN_TERM[ord("A") : ord("Z") + 1] = True
IN_TERM[ord("a") : ord("z") + 1] = True
IN_TERM[128:] = True
