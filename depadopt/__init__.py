"""Dependency-adoption analytics over software bills of materials, on Spark.

The package turns nested SBOM documents into project-to-dependency edges,
measures how many distinct projects use every package name and every
(name, version) pair, ranks those shares, keeps the results as dated
snapshots and answers lookups against the snapshot history. Every function
takes and returns DataFrames (or writes them), so the whole pipeline is one
Catalyst plan per job.
"""

__all__ = ["schemas"]
