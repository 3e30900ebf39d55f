"""Titles and given names that mark a person in text.

Given names stand by script and gender: each is replaced by another of its row, so no name may stand
in two rows. Names that are mostly read as other words, such as Will, May or Virginia, are left out.
"""

from __future__ import annotations

#: Titles after which a name stands.
TITLES = """
Mr Mrs Ms Miss Mx Madam Sir Dame Lord Lady Dr Doctor Prof Professor Rev Reverend Capt Captain Sgt Sergeant Lt Lieutenant
Col Colonel Gen Judge Senator Herr Herrn Frau Fräulein Doktor Professorin Monsieur Madame Mademoiselle Mme Mlle Docteur
Professeur Maître Señor Señora Señorita Sr Sra Srta Don Doña Doctora Dra Profesor Profesora Signor Signora Signorina Dott
Dottore Dottoressa Senhor Senhora Meneer Mevrouw
господин госпожа доктор профессор г-н г-жа Господин Госпожа Доктор Профессор Г-н Г-жа
"""

GIVEN = {    "latin female": """
Anna Maria Emma Julia Sarah Laura Sofia Clara Elena Marta Alice Nina Eva Lucia Ines Greta
Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily
Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela
Nicole Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Heather Diane Julie Joyce Victoria Kelly Christina
Joan Evelyn Lauren Judith Olivia Frances Martha Cheryl Megan Andrea Hannah Jacqueline Ann Anne Jean Teresa Gloria Sara Janice
Doris Kathryn Theresa Beverly Denise Marilyn Amber Danielle Brittany Diana Abigail Jane Lori Tammy Kayla Alexis Tiffany Marie
Bonnie Tracy Isabella Ava Mia Charlotte Amelia Harper Ella Chloe Zoe Zoë Lily Layla Nora Hazel Aurora Stella Lucy Eleanor
Caroline Claire Audrey Allison Leah Molly Natalie Naomi Sophie Sophia Ruth Helen Irene Edith Esther Rosa Rosemary Sally Sheila
Wendy Yvonne Tina Tara Tanya Sylvia Stacy Rhonda Rita Peggy Paula Norma Monica Maureen Lynn Lorraine Loretta Leslie Kristen
Kristin Kim Katie Kate Juanita Josephine Jill Jenny Jamie Holly Gail Erin Erica Ellen Eileen Dolores Connie Cathy Carrie Carmen
Beth Becky Annie Anita Alicia Fiona Gemma Imogen Isla Harriet Phoebe Poppy Siobhan Niamh Aoife Bridget Nicola Hilary Gillian
Ursula Monika Petra Sabine Susanne Renate Helga Karin Brigitte Ingrid Erika Christa Gisela Andreja Claudia Birgit Heike Martina
Gabriele Silke Anja Anke Antje Katja Katrin Kathrin Katharina Johanna Lena Lea Leonie Luisa Marlene Mila Franziska Frieda Ida
Heidi Hildegard Jana Jutta Kerstin Nadine Sandrine Silvia Simone Steffi Stefanie Svenja Tanja Ulrike Ute Vera Verena Waltraud
Nathalie Isabelle Sylvie Françoise Monique Valérie Véronique Céline Aurélie Élodie Émilie Hélène Chantal Camille Manon Léa Inès
Jeanne Juliette Louise Lucie Margaux Marguerite Mathilde Mélanie Noémie Océane Pauline Sabrina Solène Thérèse Virginie Agnès
Amélie Anaïs Brigit Cécile Colette Corinne Delphine Dominique Geneviève Ginette Joséphine Laurence Laetitia Madeleine Martine
María Carmela Josefa Isabel Dolors Pilar Teresita Ana Francisca Cristina Antonia Mercedes Lucía Sofía Marina Paloma Rocío Raquel
Silvina Sonia Susana Verónica Yolanda Ximena Valentina Valeria Ángela Ángeles Beatriz Blanca Catalina Concepción Consuelo Daniela
Encarnación Esperanza Estrella Eugenia Fernanda Gabriela Guadalupe Inés Inmaculada Jimena Juana Leticia Lorena Lourdes Luz
Magdalena Manuela Margarita Montserrat Natalia Noelia Nuria Olga Patrizia Rosario Soledad Camila Carolina Alejandra Alba Amparo
Giulia Chiara Francesca Federica Giorgia Alessandra Elisa Ilaria Paola Roberta Serena Simona Stefania Giovanna Giuseppina Ludovica
Joana Mariana Leonor Matilde Fátima Letícia Luana Larissa Bruna Aline Anneke Femke Sanne Lotte Maaike Marijke Saskia
Agnieszka Małgorzata Katarzyna Ewa Krystyna Barbora Joanna Zofia Aleksandra Magda Hana Lenka Zuzana Ivana Jelena Milica Astrid
Freja Linnea Sigrid Solveig Kirsten Mette Birgitta Kristina Annika Aino Helmi Fatima Aisha Ayesha Khadija Zainab Maryam Mariam
Leila Yasmin Noor Nour Salma Amina Samira Zeynep Elif Ayşe Emine Hatice Priya Anjali Deepika Kavita Lakshmi Pooja Sunita Neha
Aditi Ananya Divya Meera Shreya Mei Xiu Yuki Sakura Haruka Yoko Keiko Akiko Naoko Linh Thuy Ngoc Siti Dewi Putri
""",
    "latin male": """
John David Peter Thomas Daniel Lukas Martin Paul Carlos Hugo Felix Oscar Pablo Simon Victor Max
James Mark Robert Michael William Richard Joseph Charles Christopher Matthew Anthony Steven Stephen Andrew Kenneth Joshua Kevin Brian
George Timothy Ronald Edward Jason Jeffrey Geoffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin
Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Jose José Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy
Walter Christian Keith Roger Terry Harry Sean Shaun Jesse Roy Louis Billy Bruce Eugene Wayne Randy Vincent Russell Philip Phillip
Bobby Johnny Bradley Liam Mason Logan Lucas Oliver Elijah Aiden Jackson Sebastian Owen Caleb Isaac Luke Gabriel Julian Levi
Theodore Joel Ian Craig Colin Alan Allan Allen Albert Alfred Arthur Barry Ben Bernard Brett Bill Bob Brendan Calvin Cameron Carl
Cecil Chad Chris Clarence Clifford Clyde Corey Curtis Dale Dan Darren Darryl Dave Dean Derek Derrick Donald Duncan Dustin Dwight
Earl Eddie Edgar Edwin Elliot Ernest Evan Francis Frank Franklin Fred Frederick Gareth Gavin Gerald Gilbert Glenn Gordon Graham
Greg Harold Harvey Herbert Herman Howard Hugh Ivan Jeff Jim Jimmy Joe Jon Karl Kurt Lance Lawrence Lee Leo Leon Leonard Leroy
Lewis Lloyd Malcolm Marcus Marvin Matt Maurice Melvin Micah Mike Mitchell Morris Neil Nick Nigel Norman Pete Phil Ralph
Raymond Rick Rodney Ross Rupert Sam Sidney Spencer Stanley Steve Stuart Stewart Ted Tim Todd Tom Tony Travis Trevor Troy Vernon
Wesley Declan Connor Conor Callum Angus Alistair Ewan Fergus Finn Kieran Niall Padraig Rhys Dylan Archie Alfie Freddie Toby
Hans Klaus Jürgen Wolfgang Uwe Bernd Günter Günther Horst Dieter Manfred Helmut Gerhard Heinz Werner Rainer Ralf
Andreas Stefan Stephan Markus Matthias Christoph Sven Jens Jörg Torsten Thorsten Dirk Holger Olaf Heiko Florian Tobias Jan Jonas
Leonhard Moritz Maximilian Niklas Philipp Fabian Dominik Benedikt Emil Anton Friedrich Wilhelm Otto Heinrich Hermann Joachim
Johann Johannes Josef Kai Konrad Lars Ludwig Lutz Marcel Marco Norbert Oskar Reinhard Rolf Rudolf Siegfried Ulrich
Volker Wolfram Xaver Pierre Michel Philippe Alain Jacques Bernhard Christophe Nicolas Laurent Frédéric Éric Stéphane Pascal
Thierry Olivier Julien Sébastien Guillaume Antoine François Mathieu Matthieu Maxime Alexandre Arnaud Baptiste Benoît Bruno Cédric
Claude Clément Damien Denis Didier Émile Étienne Fabrice Gérard Gilles Grégoire Guy Henri Hervé Jérôme Joël Loïc Luc Marc Marcelin
Quentin Raphaël Rémi Rémy René Romain Serge Théo Thibault Tristan Valentin Xavier Yann Yves Yvan Gaston Gustave
Antonio Manuel Francisco Juan Javier Miguel Ángel Rafael Pedro Fernando Luis Alberto Sergio Jorge Alejandro Diego Andrés Adrián
Enrique Ramón Vicente Raúl Álvaro Iván Rubén Roberto Eduardo Ricardo Ignacio Joaquín Jaime Mario Salvador Emilio Julio
Guillermo Agustín Alfonso Alfredo Armando Arturo César Cristian Cristóbal Domingo Ernesto Esteban Felipe Gonzalo Gustavo Héctor
Hernán Jesús Leandro Lorenzo Marcos Martín Mateo Matías Mauricio Nicolás Óscar Pascual Rodrigo Rogelio Tomás Víctor Iker Gael
Giuseppe Giovanni Luigi Francesco Alessandro Andreu Matteo Luca Davide Federico Filippo Gianluca Giacomo Giorgio Leonardo Massimo
Michele Paolo Pietro Riccardo Salvatore Stefano Vincenzo João Paulo Tiago Luiz Gonçalo Nuno Rui Vasco Thiago Caio Otávio
Willem Pieter Hendrik Jeroen Joost Maarten Sander Bram Daan Piotr Krzysztof Andrzej Tomasz Paweł Marcin Jakub Michał Łukasz
Grzegorz Wojciech Jiří Petr Pavel Tomáš Václav Milan Zoran Dragan Goran Nikola Marko Luka László István Zoltán Gábor Attila
Erik Nils Anders Björn Gunnar Magnus Mikael Håkan Henrik Søren Rasmus Mikkel Kristian Øyvind Matti Juhani Mikko Antti
Mohammed Muhammad Mohamed Mohammad Ahmed Ahmad Ali Omar Hassan Hussein Ibrahim Yusuf Youssef Khalid Mustafa Mahmoud Abdullah Karim
Tariq Bilal Hamza Mehmet Murat Emre Burak Raj Rajesh Rahul Amit Anil Arjun Ashok Deepak Ganesh Krishna Manoj Rakesh Ravi Sanjay
Sunil Suresh Vijay Vikram Arun Rohan Wei Hiroshi Takeshi Kenji Akira Satoshi Haruto Kazuo Minh Tuan Budi Agus Chidi Kwame Kofi
""",
    "cyrillic female": """
Анна Мария Елена Ольга Ирина Наталья Татьяна Вера Светлана Екатерина Людмила Галина Валентина Нина Надежда Юлия Александра
Анастасия Дарья Ксения Виктория Полина Алиса София Софья Евгения Маргарита Лариса Тамара Раиса Зинаида Антонина Алла Оксана
Яна Кристина Диана Алина Елизавета Варвара Вероника Валерия Марина Инна Лидия Любовь Жанна Эльвира Оксанна Наталия
""",
    "cyrillic male": """
Иван Сергей Алексей Дмитрий Андрей Николай Павел Борис Александр Владимир Михаил Евгений Виктор Юрий Олег Игорь Анатолий
Константин Максим Роман Антон Артём Артем Кирилл Денис Никита Илья Пётр Петр Василий Григорий Вячеслав Валерий Виталий Геннадий
Леонид Станислав Фёдор Федор Степан Тимофей Егор Даниил Матвей Марк Лев Георгий Вадим Руслан Тимур Ярослав Святослав Глеб
Семён Семен Эдуард Аркадий Яков Захар Богдан Тарас Всеволод Ростислав
""",
}
