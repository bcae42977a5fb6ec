"""Streaming jobs: keep monthly reports current while rows arrive, late ones included."""
