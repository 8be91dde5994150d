from courseloom.cli import main

main()
