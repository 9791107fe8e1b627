"""DataFrame operators of the audit: scoping, gate and voiding, flags, matrices."""
