"""Streaming jobs. Each reads files from an input folder and keeps its state in a single folder.

No job sets a watermark, because late rows must never be dropped. Results do not depend on
arrival order or batch boundaries, and a stopped job resumes without losing or duplicating rows.
"""
