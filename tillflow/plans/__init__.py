"""Batch jobs that read complete inputs from a warehouse and publish each output once."""
