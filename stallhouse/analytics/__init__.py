"""Analytical queries across fact tables that the predefined marts do not cover."""
