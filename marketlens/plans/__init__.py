"""Runnable jobs of ``(spark, root)``, the end-to-end pipeline and where outputs are kept."""
