"""Sales models, implemented as DataFrame transformations that persist nothing."""
