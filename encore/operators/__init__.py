"""Reusable distributed building blocks: size-checked joins, ranks without
single-task windows, top-k with explicit tie-breaks and basket pair counting."""
