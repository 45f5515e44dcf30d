"""Jobs for filing worker documents with each tenant's certification portal."""
