"""Estate audit analyses, implemented as DataFrame transformations."""
