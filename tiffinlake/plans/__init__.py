"""Batch jobs that read raw feeds and keep the warehouse up to date.

Each job takes a session and the folder of the export tables. Those that store something also take
`warehouse_dir`; without it they use a warehouse that lasts as long as the application.
"""
