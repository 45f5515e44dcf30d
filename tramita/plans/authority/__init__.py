"""Jobs for filing hires (alta), contract annexes (anexo) and terminations (baja) with the authority."""
